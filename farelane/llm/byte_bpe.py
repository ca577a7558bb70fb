"""Byte-level BPE from a rank file, with merges found through segment trees.

A tree over a piece's bytes keeps, at its root, the lowest rank of any pair of
neighbours and the leftmost place that has it. A merge changes the pairs of its
live neighbours only, so it updates three leaves and their ancestors; a piece
of n bytes takes n log n steps however long it is. Many pieces of like length
are merged side by side, one row of a numpy array each.
"""

from __future__ import annotations

import base64
from functools import lru_cache, partial

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents, with_computed
from farelane.llm.pieces import PATTERN, PieceEncoder, tokenizer_path

RANKS = "byte_bpe_50k.tiktoken"
NONE = np.int64(1) << np.int64(62)
#: Tree cells held at once.
CELLS = 1 << 20


class ByteBpe:
    """Encoder and decoder for one table of ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(self.tokens) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, NONE if they don't join or one is missing (-1)."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of pieces that are not tokens themselves, all of at most the same power of two of bytes."""
        width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        # One cell more on either side stands for what lies outside the piece.
        token = np.full((n, width + 2), -1, np.int64)
        token[:, 1:-1][np.arange(width) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int64)
        ranks = self._rank(token[:, 1:-1], token[:, 2:])
        tree[:, width:] = np.where(ranks < NONE, ranks * width + np.arange(width), NONE)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best % width + 1
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            token[rows, at] = best // width
            token[rows, gone] = -1
            after[rows, at] = right
            before[rows, np.minimum(right, width + 1)] = at
            right = np.minimum(right, width + 1)
            for place, rank in ((gone, np.full(len(rows), NONE)), (at, self._rank(token[rows, at], token[rows, right])),
                                (left, self._rank(token[rows, left], token[rows, at]))):
                inside = place > 0
                r, node = rows[inside], place[inside] - 1 + width
                tree[r, node] = np.where(rank < NONE, rank * width + place - 1, NONE)[inside]
                while width > 1 and len(node) and node[0] > 1:
                    node = node >> 1
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            rows = rows[tree[rows, 1] < NONE]
        live = token >= 0
        return np.split(token[live], np.cumsum(live.sum(axis=1))[:-1])

    def encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; equal pieces of different texts are merged once."""
        cut = [[p.encode("utf-8", "replace") for p in self.pattern.findall(text)] for text in texts]
        ids = {p: np.array([self.ranks[p]]) for each in cut for p in each if p in self.ranks}
        new = sorted({p for each in cut for p in each}.difference(ids), key=len)
        at = 0
        while at < len(new):
            width = 1 << (len(new[at]) - 1).bit_length()
            end = at
            while end < len(new) and len(new[end]) <= width and (end - at) * width <= CELLS:
                end += 1
            ids.update(zip(new[at:end], self.merge(new[at:end]), strict=True))
            at = end
        return [np.concatenate([ids[p] for p in each]) if each else np.zeros(0, np.int64) for each in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def load(path: str) -> tuple[ByteBpe, PieceEncoder]:
    """The encoder of a rank file, and its memory of pieces."""
    with open(path, "rb") as lines:
        bpe = ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
    return bpe, PieceEncoder(bpe.encode_pieces, "<u4")


def _encode(batch, ranks: str, folder: str | None):
    return [load(tokenizer_path(ranks, folder))[1].encode_texts(batch.column("text").to_pylist())]


def _decode(batch, ranks: str, folder: str | None):
    bpe, _ = load(tokenizer_path(ranks, folder))
    return [[None if ids is None else bpe.decode(np.frombuffer(ids, "<u4")) for ids in batch.column("ids").to_pylist()]]


def encode(docs: DataFrame, ranks: str = RANKS, folder: str | None = None) -> DataFrame:
    """(doc_id, ids) with the ids of each text as little-endian 32-bit numbers; none for a null or empty text."""
    return with_computed(docs.select("doc_id", "text"), "ids binary", partial(_encode, ranks=ranks, folder=folder))


def decode(encoded: DataFrame, ranks: str = RANKS, folder: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; null ids stay null."""
    return with_computed(encoded, "decoded binary", partial(_decode, ranks=ranks, folder=folder), drop=())


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with checksums of both."""
    return decode(encode(documents(spark, folder))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
