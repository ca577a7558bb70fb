"""Token ids of whole texts, with each distinct space-separated piece encoded once per worker.

A public tokenizer splits a text into words before it merges anything, so a
text cut before every single space that precedes a word has the same ids piece
by piece as in one go. Natural text repeats its words, which makes the lookup
of a known piece far cheaper than encoding it again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable
from functools import wraps

import numpy as np

_WORD_AFTER_SPACE = re.compile(r"(?= \S)")
_ODD_SPACE = re.compile(r" (?:\s|$)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR of the running process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_pieces(text: str) -> list[str]:
    """``text`` cut before each space that precedes a character other than white space."""
    if _ODD_SPACE.search(text):
        return _WORD_AFTER_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class PieceEncoder:
    """Encodes texts by way of their pieces and remembers up to ``max_chars`` characters of pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable], dtype: str = "<u2", max_chars: int = 8_000_000,
                 split: Callable[[str], list[str]] = split_pieces):
        self.encode, self.dtype, self.max_chars, self.split = encode, np.dtype(dtype), max_chars, split
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def encode_texts(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as the bytes of an array of ``dtype``; a null text has none."""
        pieces = [self.split(text) if text else [] for text in texts]
        new = list({piece for each in pieces for piece in each}.difference(self.known))
        if self.chars > self.max_chars:
            self.known, self.chars = {}, 0
            new = list({piece for each in pieces for piece in each})
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            self.known.update(zip(some, (np.array(ids, self.dtype).tobytes() for ids in self.encode(some)), strict=True))
        self.chars += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, each)) for each in pieces]


_held: dict[tuple[str, str], object] = {}


def held_alone(load: Callable) -> Callable:
    """``load`` with its last result kept, in place of any other encoder that this process holds.

    Spark uses Python processes again for later jobs. Encoders of earlier ones, with all
    the pieces that they remember, would only take memory there.
    """
    @wraps(load)
    def held(path: str):
        key = load.__name__, path
        if key not in _held:
            _held.clear()
            _held[key] = load(path)
        return _held[key]

    return held


@held_alone
def library_encoder(path: str) -> PieceEncoder:
    """An encoder for a vocabulary file of the tokenizers library, without special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    return PieceEncoder(lambda some: (x.ids for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)), dtype)


#: The rule by which byte-level vocabularies in rank files cut a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankEncoder:
    """Encodes whole texts with a rank file, fast enough to remember nothing."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.dtype = np.dtype("<u2" if len(ranks) < 1 << 16 else "<u4")

    def encode_texts(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as the bytes of an array of ``dtype``; a null text has none."""
        return [np.array(self.encode(text or ""), self.dtype).tobytes() for text in texts]


@held_alone
def rank_encoder(path: str) -> RankEncoder:
    """An encoder for a rank file, without special tokens."""
    return RankEncoder(path)


@held_alone
def fallback_encoder(path: str) -> PieceEncoder:
    """An encoder for a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    dtype = "<u2" if model.vocab_size() <= 1 << 16 else "<u4"
    return PieceEncoder(lambda some: model.encode([x.removeprefix(" ") for x in some], num_threads=1), dtype, max_chars=3_000_000)
