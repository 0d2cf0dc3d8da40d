"""Texts as sequences of word hashes, and hashes over several words."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa

from .chunks import ChunkCodes, kept

WORD = re.compile(r"\w+")
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words = [WORD.findall(c.lower()) for c in chunks]
    flat = np.array([w for own in words for w in own], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=True) if len(flat) else np.zeros(0, np.uint64)
    return hashes, np.fromiter(map(len, words), np.int64, len(words))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and the number of words of each text."""
    return kept("words", lambda: ChunkCodes(_encode, dtype=np.uint64))(texts)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * PRIME
    return values ^ (values >> np.uint64(29))


def window_hashes(words: np.ndarray, places: list[int]) -> np.ndarray:
    """For each start, a hash of the words at ``places`` after it, in their order."""
    count = max(0, len(words) - places[-1])
    out = np.full(count, len(places), np.uint64)
    for place in places:
        out = mix(out + words[place : place + count])
    return out
