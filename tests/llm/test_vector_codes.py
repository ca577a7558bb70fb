"""Vector codes against a direct version that compares every part with every entry."""

from __future__ import annotations

import numpy as np

from farelane.llm import vector_codes

RNG = np.random.default_rng(11)


def nearest_by_all_distances(parts, entries):
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def fitted_by_all_distances(vectors, parts, entries, rounds):
    split = np.array(vectors).reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    codebooks = split[:, :entries].copy()
    for _ in range(rounds):
        for rows, codebook in zip(split, codebooks):
            of, _ = nearest_by_all_distances(rows, codebook)
            for entry in set(of.tolist()):
                codebook[entry] = rows[of == entry].sum(axis=0) // (of == entry).sum()
    return codebooks


def test_transform_keeps_distances_and_orders_by_changes_of_sign():
    matrix = vector_codes.transform_matrix(16)
    assert (matrix.T @ matrix == 16 * np.eye(16)).all()
    assert (np.diff(matrix, axis=0) != 0).sum(axis=0).tolist() == list(range(16))


def test_nearest_entry_equals_all_distances():
    for width in (1, 2, 3, 8, 13, 16):
        for spread in (1, 3, 1000):  # small numbers give many ties
            parts, entries = RNG.integers(-spread, spread + 1, (500, width)), RNG.integers(-spread, spread + 1, (60, width))
            for got, want in zip(vector_codes.nearest(parts, entries), nearest_by_all_distances(parts, entries)):
                assert (got == want).all()


def test_codebooks_and_codes_equal_a_direct_version(spark):
    vectors = RNG.integers(-40, 200, (600, 12)).tolist()
    vectors[100:130] = [vectors[0]] * 30
    rows = [(i, v, "old", 5) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, code string, own int").repartition(5)
    codebooks = vector_codes.fit_codebooks(df, parts=3, entries=20, rounds=4)
    want = fitted_by_all_distances(vectors, 3, 20, 4)
    assert (codebooks == want).all()
    split = np.array(vectors).reshape(600, 3, 4)
    found = [nearest_by_all_distances(split[:, part], want[part]) for part in range(3)]
    got = {r.vec_id: (list(r.code), r.error, r.own) for r in vector_codes.encode_vectors(df, codebooks).collect()}
    assert got == {i: ([int(of[i]) for of, _ in found], sum(int(d[i]) for _, d in found), 5) for i in range(600)}


def test_odd_vectors(spark):
    schema = "vec_id long, vector array<long>"
    few = spark.createDataFrame([(2, [1, 2, 3, 4, 5]), (1, [7]), (1, [7]), (None, []), (3, [])], schema)
    codebooks = vector_codes.fit_codebooks(few)
    assert codebooks.shape == (4, 5, 2) and codebooks[0].tolist()[:3] == [[7, 0], [7, 0], [1, 2]]
    rows = vector_codes.encode_vectors(few, codebooks).collect()
    assert len(rows) == 5 and all(r.error == 0 for r in rows)
    none = few.where("false")
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0
    empty = spark.createDataFrame([(1, []), (2, [])], schema)
    assert [(bytes(r.code), r.error) for r in vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).collect()] == [(bytes(4), 0)] * 2


def test_every_embedding_gets_a_code(spark, tmp_path):
    vectors = [(i, RNG.normal(0, 0.3, 8).tolist(), i % 3 or None) for i in range(40)]
    bad = [(50, None, 1), (51, [0.1, None] * 4, 1), (52, [float("nan")] * 8, 1), (53, [float("inf")] * 8, None)]
    spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = {r.vec_id: r for r in vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()}
    assert sorted(rows) == list(range(40)) and {len(r.code) for r in rows.values()} == {8}
    for i, _, label in vectors:
        assert rows[i].label_error == sum(rows[j].error for j, _, other in vectors if other == label)
