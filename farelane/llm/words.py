"""Words of a text and hashes of their sequences.

A word is a run of characters other than the six ASCII white-space characters,
which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that close inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values, by doubling: a window is two overlapping shorter ones."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    done, length = mixed(hashes), 1
    while length < size:
        step = min(length, size - length)
        done = mixed(done[:len(done) - step] * np.uint64(0x9E3779B97F4A7C15) + done[step:])
        length += step
    return done


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that starts where ``starts`` is true."""
    edges = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(starts)
    edges[at] += 1
    np.add.at(edges, np.minimum(at + size, n_words), -1)
    return np.cumsum(edges[:-1]) > 0
