"""Token ids on disk in canonical, length-limited Huffman codes.

Code lengths follow the counts of all ids, and canonical codes need only those
lengths to be rebuilt. Ids are written in blocks that decode independently;
inside a block the bit offset of every ``STEP``-th id is kept, so that decoding
can start there and runs on many stretches at once.

A stored set is a folder with two Parquet tables: ``codes`` (id, bits) and
``blocks``. A block holds whole consecutive documents in ascending doc_id order:
``start`` (ids before the block), ``doc_ids``, ``n_tokens`` (of each document),
``offsets`` (little-endian 64-bit) and ``payload``. Each file's blocks ascend.
"""

from __future__ import annotations

import heapq
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents
from farelane.llm.token_store import id_dtype, tokenised
from farelane.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
MAX_BITS = 20
STEP = 256
#: A block ends with the document that brings it to this many ids.
BLOCK = 1 << 16
BLOCKS = "start long, doc_ids array<long>, n_tokens array<long>, offsets binary, payload binary"


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, at most ``most``; 0 for symbols that never occur.

    Plain Huffman lengths are capped, and the shortest codes that can spare it
    then give way until the lengths fit a prefix code again.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    heap = [(int(counts[s]), i) for i, s in enumerate(used)]
    heapq.heapify(heap)
    parent = {}
    for node in range(len(used), 2 * len(used) - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = node
        heapq.heappush(heap, (a + b, node))
    depth = {2 * len(used) - 2: 0}
    for node in range(2 * len(used) - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    of = np.minimum([depth[i] for i in range(len(used))], most)
    spent = int((1 << (most - of)).sum())
    for i in np.lexsort((counts[used], -of)):  # longest codes below the limit first, rarest first among equals
        while spent > 1 << most and of[i] < most:
            of[i] += 1
            spent -= 1 << int(most - of[i])
    lengths[used] = of
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes numbered by length, then by symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    code, last = 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for s in order[lengths[order] > 0]:
        code <<= int(lengths[s]) - last
        codes[s], last = code, int(lengths[s])
        code += 1
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, step: int = STEP) -> tuple[np.ndarray, bytes]:
    """The bit offset of every ``step``-th id, and the codes of all ids as bytes, highest bit first."""
    if not len(ids):
        return np.zeros(0, np.int64), b""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    at = ends - bits
    placed = codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)  # in the 64 bits from the 32-bit word it begins in
    word, first = np.unique(at >> 5, return_index=True)
    joined = np.bitwise_or.reduceat(placed, first)
    words = np.zeros(int(ends[-1]) // 32 + 2, np.uint64)
    words[word] |= joined >> np.uint64(32)
    words[word + 1] |= joined & np.uint64(0xFFFFFFFF)
    return at[::step], words.astype(">u4").tobytes()


@lru_cache(maxsize=2)
def decoding_table(lengths: bytes, most: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The symbol for every value of the next ``most`` bits, and the code length of each symbol."""
    bits = np.frombuffer(lengths, np.uint8).astype(np.int64)
    symbols = np.flatnonzero(bits)
    symbols = symbols[np.lexsort((symbols, bits[symbols]))]
    spans = 1 << (most - bits[symbols])
    table = np.zeros(1 << most, np.uint32)
    table[:spans.sum()] = np.repeat(symbols, spans)
    return table, bits


def decode(n: int, offsets: np.ndarray, payload: bytes, lengths: bytes, step: int = STEP, most: int = MAX_BITS) -> np.ndarray:
    """The ``n`` ids of a block; the stretches between kept offsets advance together, one id at a time."""
    table, bits = decoding_table(lengths, most)
    words = np.frombuffer(payload + bytes(8), ">u4").astype(np.uint64)
    out = np.zeros((len(offsets), step), np.uint32)
    at = offsets.astype(np.int64)
    last = n - step * (len(offsets) - 1)
    for i in range(min(n, step)):
        if i == last:
            at = at[:-1]
        word = at >> 5
        window = (words[word] << np.uint64(32)) | words[word + 1]
        symbol = table[(window >> (64 - most - (at & 31)).astype(np.uint64)) & np.uint64((1 << most) - 1)]
        out[:len(at), i] = symbol
        at = at + bits[symbol]
    return out.ravel()[:n]


def _count(batches, dtype: str):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids").to_pylist():
            seen = np.bincount(np.frombuffer(ids, dtype))
            if len(seen) > len(total):
                seen, total = total, seen
            total[:len(seen)] += seen
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _blocks(batches, dtype: str, lengths: bytes):
    bits = np.frombuffer(lengths, np.uint8).astype(np.int64)
    codes = canonical_codes(bits)

    def block(rows: list[dict]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(r["ids"] for r in rows), dtype)
        offsets, payload = encode(ids, bits, codes)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[0]["start"]]), pa.array([[r["doc_id"] for r in rows]], pa.list_(pa.int64())),
             pa.array([[r["n_tokens"] for r in rows]]), pa.array([offsets.astype("<i8").tobytes()]), pa.array([payload])],
            ["start", "doc_ids", "n_tokens", "offsets", "payload"])

    rows, held, after = [], 0, None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            for row in batch.slice(at, 500).to_pylist():
                if rows and (held >= BLOCK or row["start"] != after):
                    yield block(rows)
                    rows, held = [], 0
                rows.append(row)
                held += row["n_tokens"]
                after = row["start"] + row["n_tokens"]
    if rows:
        yield block(rows)


def write_ids(docs: DataFrame, path: str, tokenizer: str = TOKENIZER, end_id: int = END_ID, folder: str | None = None) -> None:
    """Tokenise documents and write their ids under ``path``, in ascending doc_id order.

    A null or empty text is written as its end id alone; a null doc_id comes
    first. Without documents both tables are empty.
    """
    rows = tokenised(docs, tokenizer, end_id, folder, ordered=True)
    dtype = id_dtype(tokenizer, folder).str
    # One row per id of the vocabulary at most.
    counts = rows.select("ids").mapInArrow(partial(_count, dtype=dtype), "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    n = np.zeros(max((r[0] for r in counts), default=0) + 1, np.int64)
    for symbol, count in counts:
        n[symbol] = count
    lengths = code_lengths(n)
    spark = docs.sparkSession
    spark.createDataFrame([(i, int(b)) for i, b in enumerate(lengths) if b], "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    (rows.select("doc_id", "start", "n_tokens", "ids")
     .mapInArrow(partial(_blocks, dtype=dtype, lengths=lengths.astype(np.uint8).tobytes()), BLOCKS)
     .sortWithinPartitions("start").write.parquet(f"{path}/blocks"))


def _documents(batches, lengths: bytes):
    for batch in batches:
        for row in batch.to_pylist():
            n_tokens = np.array(row["n_tokens"], np.int64)
            ends = np.cumsum(n_tokens)
            ids = decode(int(ends[-1]), np.frombuffer(row["offsets"], "<i8"), row["payload"], lengths).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - n_tokens), pa.array(n_tokens),
                 pa.array([ids[a:b].tobytes() for a, b in zip(ends - n_tokens, ends, strict=True)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents written under ``path``: doc_id, start, n_tokens and ids as little-endian 32-bit numbers."""
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r.id for r in codes), default=0) + 1, np.uint8)
    for r in codes:
        lengths[r.id] = r.bits
    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        partial(_documents, lengths=lengths.tobytes()), "doc_id long, start long, n_tokens long, ids binary")


def stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids in Huffman codes, read them back, and report each document's place and checksum."""
    path = new_run_dir(spark, "huffman")
    write_ids(documents(spark, folder), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
