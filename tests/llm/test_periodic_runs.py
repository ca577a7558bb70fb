"""Periodic runs against a direct version that compares all words at every lag."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from farelane.llm import periodic_runs

RNG = np.random.default_rng(3)


def runs_by_all_lags(words, least):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at - start + lag >= max(least, 2 * lag):
                found.setdefault((start, at - start + lag), lag)
            at += at == start
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def made_up(kind: int, n: int) -> list[int]:
    """Sequences with many runs: few different words, two blocks in random order, and repeated stretches with errors."""
    if kind < 2:
        return RNG.integers(0, 2 + kind, n).tolist()
    if kind == 2:
        short, long = [0], [0, 1]
        while len(long) < n:
            short, long = long, long + short
        return long[:n]
    if kind == 3:
        blocks = [RNG.integers(0, 2, RNG.integers(1, 9)).tolist() for _ in range(2)]
        return [x for _ in range(20) for x in blocks[RNG.integers(2)]][:n]
    words = np.tile(RNG.integers(0, 3, RNG.integers(1, 20)), n)[:n]
    words[RNG.integers(0, n, 2)] = 5
    return words.tolist()


@pytest.mark.parametrize("least", [2, 8, 12, 20])
def test_runs_equal_those_at_all_lags(least):
    for _ in range(60):
        texts = [made_up(RNG.integers(5), int(n)) for n in RNG.integers(1, 150, 3)]
        got = periodic_runs.find_runs(np.array([w for t in texts for w in t]), np.repeat(np.arange(3), list(map(len, texts))), least)
        want, before = [], 0
        for text in texts:
            want += [[start + before, length, lag] for start, length, lag in runs_by_all_lags(text, least)]
            before += len(text)
        assert sorted(got.tolist()) == sorted(want)


def test_documents_lose_their_repetitions(spark):
    lines = " ".join(f"w{i}" for i in range(9))
    texts = [None, "", " \n", "one", "a b " * 6, f"start {lines} {lines}\n{lines} w0 end", "a b " * 5, "x " * 400_000, lines]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts + texts[4:5])], "doc_id long, text string, runs int, collapsed string")
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    runs = {i: [tuple(run) for run in r.runs] for i, r in rows.items()}
    assert {i: r for i, r in runs.items() if r} == {4: [(0, 12, 2)], 5: [(1, 28, 9)], 7: [(0, 400_000, 1)], 9: [(0, 12, 2)]}
    assert [rows[i].collapsed for i in (0, 2, 3, 4, 5, 7)] == ["", "", "one", "a b", f"start {lines} end", "x"]
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b " * 6 + "- " + "c d e " * 5 + "f " * 15
    docs = spark.createDataFrame([(1, text), (None, "no run"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_summary(docs).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows[1] == (3, 13, 15, 3, 5000, hashlib.sha256(b"0,12,2\n13,15,3\n28,15,1\n").hexdigest(), hashlib.sha256(b"a b - c d e f").hexdigest())
    assert rows[None] == (0, None, None, None, None, nothing, hashlib.sha256(b"no run").hexdigest()) and rows[2][-1] == nothing
