"""Integer codes for whole texts, looked up chunk by chunk.

Natural text repeats its words, so a text is cut before each single space or line break and
every distinct chunk is coded once per Python worker. Arrow does the cutting and finds the
distinct chunks of a batch; numpy puts the codes of each text together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Two white-space characters in a row, Unicode ones included.
WHITE_RUN = r"[\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]{2}"


def text_slices(texts: pa.Array, max_bytes: int = 1_500_000) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``max_bytes`` (one text at least).

    Memory that Arrow no longer needs is given back at the end, as workers live long.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``flat[s:s + n]`` for each start and length."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of the given lengths (0 for an empty run)."""
    ends = np.cumsum(lengths)
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[ends] - total[ends - lengths]


# Random numbers for the bytes of a chunk, and odd multipliers for their places.
_RANDOM = np.random.default_rng(2718)
BYTE_NUMBERS = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_NUMBERS = _RANDOM.integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def string_hashes(strings: pa.LargeStringArray) -> np.ndarray:
    """A 64-bit hash of each string (none may be null)."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    lengths = np.diff(ends)
    data = strings.buffers()[2]
    values = BYTE_NUMBERS[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]] if data else np.zeros(0, np.uint64)
    place = np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], lengths)
    values ^= values >> np.uint64(31)
    values *= PLACE_NUMBERS[place & 63] + (place >> 6).astype(np.uint64) * np.uint64(2)
    total = segment_sums(values, lengths) + lengths.astype(np.uint64)
    return total ^ (total >> np.uint64(32))


class ChunkCodes:
    """Codes of texts from an encoder of chunks; remembers at most ``max_entries`` chunks.

    ``encode(chunks)`` gets chunks as they stand in the text, led by their space or line
    break, and returns all their codes in one array with the number for each chunk. It must
    hold that coding the chunks of a text one by one equals coding the text. A text's first
    chunk has no space in front unless ``lead`` adds one. ``whole(text)`` codes the texts that
    match ``odd``: there a cut could fall between two white-space characters.

    Chunks are remembered by a 64-bit hash, in sorted order.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        whole: Callable[[str], np.ndarray] | None = None,
        lead: str = "",
        odd: str = WHITE_RUN,
        dtype: type = np.int64,
        max_entries: int = 600_000,
    ):
        self.encode, self.whole, self.lead, self.odd = encode, whole, lead, odd
        self.dtype, self.max_entries = dtype, max_entries
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.flat, self.used = np.zeros(1 << 16, self.dtype), 0
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        codes, lengths = self.encode(chunks)
        while self.used + len(codes) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(len(self.flat) // 2, self.dtype)])
        self.flat[self.used : self.used + len(codes)] = codes
        order = np.argsort(hashes)
        at = np.searchsorted(self.keys, hashes[order])
        self.keys = np.insert(self.keys, at, hashes[order])
        self.rows = np.insert(self.rows, at, (len(self.starts) + order).astype(np.int32))
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
        self.used += len(codes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All codes of ``texts`` (null counts as empty) and the number for each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.whole is None:
            return self._by_chunk(texts)
        odd = pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)
        if not odd.any():
            return self._by_chunk(texts)
        alone = {i: self.whole(texts[i].as_py()) for i in np.flatnonzero(odd)}
        codes, lengths = self._by_chunk(pc.if_else(pa.array(odd), "", texts))
        parts = np.split(codes, np.cumsum(lengths)[:-1])
        for i, own in alone.items():
            parts[i], lengths[i] = own, len(own)
        return np.concatenate(parts).astype(self.dtype, copy=False), lengths

    def _by_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # An empty text has no chunk.
        cut = pc.if_else(pc.equal(texts, ""), None, pc.replace_substring(texts, "\n", " \n"))
        lists = pc.split_pattern(cut, " ")
        per_text = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if not per_text.sum():
            return np.zeros(0, self.dtype), np.zeros(len(texts), np.int64)
        found = lists.flatten().dictionary_encode()
        strings, at = found.dictionary, found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        hashes = string_hashes(strings)
        own = np.zeros(0, np.int64)
        if not self.lead:
            # First chunks come without a space and count as chunks of their own.
            first = (np.cumsum(per_text) - per_text)[per_text > 0]
            own, back = np.unique(at[first], return_inverse=True)
            at[first] = len(strings) + back
            hashes = np.concatenate([hashes, hashes[own] * np.uint64(3) + np.uint64(1)])
        if len(self.keys) + len(hashes) > self.max_entries:
            self.clear()
        if len(new := np.flatnonzero(self._find(hashes) < 0)):
            is_first = new >= len(strings)
            chunks = strings.take(pa.array(np.where(is_first, np.append(own, 0)[np.maximum(new - len(strings), 0)], new))).to_pylist()
            # A line break stands for itself, any other chunk had a space before it.
            chunks = [c if alone or c[:1] == "\n" else " " + c for c, alone in zip(chunks, is_first)]
            self._learn(hashes[new], chunks)
        row = self._find(hashes)[at]
        lengths = self.lengths[row].astype(np.int64)
        return ragged_take(self.flat, self.starts[row], lengths), segment_sums(lengths, per_text)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each remembered chunk, -1 for others."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.rows[at], -1)


_KEPT: list = []  # name and encoder


def kept(name: object, make: Callable[[], ChunkCodes]) -> ChunkCodes:
    """The encoder that this worker has used last, if it is ``name``, or else a new one.

    Workers serve one job after another, and encoders remember much, so only one is kept.
    """
    if not _KEPT or _KEPT[0] != name:
        _KEPT.clear()
        _KEPT.extend((name, make()))
    return _KEPT[1]
