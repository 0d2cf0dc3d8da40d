"""A fixed vocabulary of word pieces, and which of them start at each place of many words.

Words of one length form a matrix of code points. The hash of every substring is built up
letter by letter for all words at once and looked up among the sorted hashes of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PRIME = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the polynomial hash
SPACE = "▁"  # stands for a space in the pieces of SentencePiece models


def code_points(words: list[str]) -> np.ndarray:
    """Code points of words of one length: a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(group):
            yield int(lengths[group[0]]), group


class PieceTable:
    """Sorted hashes of ``pieces``, searched for the substrings of words."""

    def __init__(self, pieces: list[str]):
        hashes = np.zeros(len(pieces), np.uint64)
        # One bit for each slot of a small table ends the search where no piece goes on.
        self.begun = np.zeros(1 << 20, bool)
        for _, group in by_length(pieces):
            codes = code_points([pieces[i] for i in group])
            for column in codes.T:
                hashes[group] = self.extend(hashes[group], column)
                self.begun[hashes[group] >> np.uint64(44)] = True
        self.order = np.argsort(hashes)
        self.keys = hashes[self.order]
        if len(np.unique(hashes)) != len(pieces):
            raise ValueError("two pieces are equal or share a hash")
        self.longest = max(map(len, pieces), default=0)
        # Another such table turns most substrings away that only begin a piece.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    @staticmethod
    def extend(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
        mixed = (hashes + column.astype(np.uint64) + np.uint64(1)) * PRIME
        return mixed ^ (mixed >> np.uint64(29))

    def starting_at(self, codes: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each end after ``start``: the words with a piece there, and the pieces' numbers."""
        hashes, rows = np.zeros(len(codes), np.uint64), np.arange(len(codes))
        for end in range(start + 1, min(start + self.longest, codes.shape[1]) + 1):
            hashes = self.extend(hashes, codes[rows, end - 1])
            slots = hashes >> np.uint64(44)
            going = np.flatnonzero(self.begun[slots])
            if not len(going):
                return
            hashes, rows, slots = hashes[going], rows[going], slots[going]
            whole = np.flatnonzero(self.seen[slots])
            at = np.minimum(np.searchsorted(self.keys, hashes[whole]), len(self.keys) - 1)
            found = self.keys[at] == hashes[whole]
            yield end, rows[whole[found]], self.order[at[found]]


@lru_cache(maxsize=2)
def model_pieces(path: str):
    """The parsed SentencePiece model file at ``path``."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model
