"""Encoding texts into the ids of a SentencePiece model, and decoding them.

Distinct words are encoded in batches: words of equal length advance together, letter by
letter. At each position the substrings that end there are looked up in the vocabulary, and
the best way to reach the position is kept as a backpointer (Viterbi).

For a unigram model the best way has the highest sum of scores. A byte-pair model has no
such sum: its result is the one segmentation whose neighbouring pieces the model would not
have merged across their border. So there a piece may only follow a piece that stays apart
from it, which leaves exactly one way to each position and gives the ids of the
sentencepiece library.

A null text has no ids (null); an empty text has an empty list. Characters outside the
vocabulary become byte pieces, so that decoding returns every text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import WHITE_RUN, ChunkCodes, kept, ragged_take, segment_sums, text_slices
from .pieces import PRIME, SPACE, PieceTable, by_length, code_points, model_pieces
from .tables import read_table, tokenizer_file

WORD_PIECES = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = np.int64(1) << 60
SLICE_BYTES = 2_000_000  # texts encoded together; more words of one length advance at once


def merge_by_rank(text: str, ranks: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Byte-pair segmentation of a text, and the two parts that were joined last.

    Of all neighbours that make a piece, those of the lowest rank are joined first, from the left.
    """
    parts: list[str | None] = list(text)
    after, before, last = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1)), None
    waiting = [(ranks[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
    heapify(waiting)
    while waiting:
        _, i, a, b = heappop(waiting)
        j = after[i]
        if parts[i] != a or j == len(parts) or parts[j] != b:
            continue  # one of the two has been joined with another since
        last, parts[i], parts[j], after[i] = (a, b), a + b, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(parts) and parts[left] + parts[right] in ranks:
                heappush(waiting, (ranks[parts[left] + parts[right]], left, parts[left], parts[right]))
    return [p for p in parts if p is not None], last


@dataclass(frozen=True)
class Vocabulary:
    """A model's ordinary pieces in the order of their ids, and how they were merged.

    ``left`` and ``right`` are the parts of each piece (-1: a single letter), ``pairs`` the
    sorted codes of all two pieces that join into a third, with its rank in ``joined``.
    """

    path: str
    byte_pair: bool
    pieces: tuple[str, ...]
    ids: np.ndarray
    scores: np.ndarray
    ranks: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between each two neighbouring pieces.

        The states next to the border are retraced from the latest merge to the first. The
        border falls if its own merge ever comes before the merge that ended a state; of two
        equal merges the left one comes first. The last number stands for a character that
        joins with nothing.
        """
        size = len(self.pieces) + 1
        out = np.ones(len(left), bool)
        active, left, right = np.arange(len(left)), left.copy(), right.copy()
        limit = np.full(len(left), NEVER)
        while len(active):
            code = left * size + right
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            falls = (self.pairs[at] == code) & (self.joined[at] < limit)
            out[active[falls]] = False
            made_left = np.where(self.left[left] >= 0, self.ranks[left], -1)
            made_right = np.where(self.left[right] >= 0, self.ranks[right], -1)
            undo_left = made_left > made_right
            limit = np.where(undo_left, made_left, made_right + 1)
            go = ~falls & (np.maximum(made_left, made_right) >= 0)
            left, right = np.where(undo_left, self.right[left], left)[go], np.where(undo_left, right, self.left[right])[go]
            active, limit = active[go], limit[go]
        return out


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    model = model_pieces(path)
    byte_pair = model.trainer_spec.model_type == model.trainer_spec.BPE
    normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
    # Runs of spaces are merged apart from words, see encode_odd.
    normal = [x for x in normal if SPACE * 2 not in x[1]] if byte_pair else normal
    order = sorted(range(len(normal)), key=lambda i: -normal[i][2])
    rank_of = {normal[i][1]: r for r, i in enumerate(order)}
    size = len(normal)
    left, right, pairs, joined = np.full(size + 1, -1), np.full(size + 1, -1), [], []
    if byte_pair:
        merged = [merge_by_rank(p, rank_of) for _, p, _ in normal]
        normal, merged = zip(*[(n, m) for n, m in zip(normal, merged) if len(m[0]) == 1])
        size = len(normal)
        number = {p: i for i, (_, p, _) in enumerate(normal)}
        left, right = np.full(size + 1, -1), np.full(size + 1, -1)
        for i, (_, last) in enumerate(merged):
            if last:
                left[i], right[i] = number[last[0]], number[last[1]]
        for p, r in rank_of.items():
            for cut in range(1, len(p)):
                if p[:cut] in number and p[cut:] in number:
                    pairs.append(number[p[:cut]] * (size + 1) + number[p[cut:]])
                    joined.append(r)
    by_code = np.argsort(pairs) if pairs else np.zeros(0, int)
    return Vocabulary(
        path, byte_pair, tuple(p for _, p, _ in normal), np.array([i for i, _, _ in normal]),
        np.array([s for _, _, s in normal]), np.array([*(rank_of[p] for _, p, _ in normal), -1]), left, right,
        np.array(pairs, np.int64)[by_code], np.array(joined, np.int64)[by_code],
    )


class Borders:
    """``Vocabulary.apart`` with a memory: the latest pair of pieces in each slot, and its answer."""

    def __init__(self, vocabulary: Vocabulary, bits: int = 20):
        self.vocabulary, self.shift = vocabulary, np.uint64(64 - bits)
        self.pairs, self.answers = np.full(1 << bits, -1), np.zeros(1 << bits, bool)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size = len(self.vocabulary.pieces) + 1
        pairs = left * size + right
        slots = (pairs.astype(np.uint64) * PRIME) >> self.shift
        out = self.answers[slots]
        new = np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            # Of several pairs for one slot, one is remembered with its answer.
            asked, first, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            found = self.vocabulary.apart(asked // size, asked % size)
            out[new] = found[which]
            slot, latest = np.unique(slots[new[first]], return_index=True)
            self.pairs[slot], self.answers[slot] = asked[latest], found[latest]
        return out


def best_paths(codes: np.ndarray, table: PieceTable, vocabulary: Vocabulary, borders: Borders) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length: the piece that ends at each position, and where it starts.

    Characters without a piece get the number after the last piece.
    """
    count, n = codes.shape
    unknown = len(vocabulary.pieces)
    scores = np.append(vocabulary.scores, vocabulary.scores.min(initial=0) - 10)
    arriving: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(n + 1)]
    for start in range(n):
        single = np.zeros(count, bool)
        for end, rows, pieces in table.starting_at(codes, start):
            arriving[end].append((start, rows, pieces))
            if end == start + 1:
                single[rows] = True
        rows = np.flatnonzero(~single)
        arriving[start + 1].append((start, rows, np.full(len(rows), unknown)))
    last, back = np.full((count, n + 1), -1), np.zeros((count, n + 1), np.int64)
    best = np.zeros((count, n + 1))
    for end in range(1, n + 1):
        starts = np.concatenate([np.full(len(rows), start) for start, rows, _ in arriving[end]])
        rows = np.concatenate([rows for _, rows, _ in arriving[end]])
        pieces = np.concatenate([pieces for _, _, pieces in arriving[end]])
        if vocabulary.byte_pair:
            follows = np.flatnonzero(starts > 0)
            fits = np.ones(len(rows), bool)
            fits[follows] = borders.apart(last[rows[follows], starts[follows]], pieces[follows])
            starts, rows, pieces = starts[fits], rows[fits], pieces[fits]
        reached = np.full((count, min(end, table.longest) + 1), -np.inf)
        reached[rows, end - starts] = best[rows, starts] + scores[pieces]
        number = np.full(reached.shape, -1)
        number[rows, end - starts] = pieces
        length = reached.argmax(axis=1)
        every = np.arange(count)
        best[:, end], last[:, end], back[:, end] = reached[every, length], number[every, length], end - length
    return last, back


class WordEncoder:
    """Ids of chunks, the way ``ChunkCodes`` asks for them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.table = vocabulary, PieceTable(list(vocabulary.pieces))
        self.borders = Borders(vocabulary)
        pieces = model_pieces(vocabulary.path).pieces
        self.bytes = np.array([i for i, p in enumerate(pieces) if p.type == p.BYTE])
        self.ids = np.append(vocabulary.ids, 0)
        self.ranks = {p.piece: -p.score for p in pieces if p.type == p.NORMAL}
        self.numbers = {p.piece: i for i, p in enumerate(pieces) if p.type == p.NORMAL}

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [c.replace(" ", SPACE) for c in chunks]
        numbers, ids, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, group in by_length(words):
            for part in np.array_split(group, len(group) * n * 16 // 20_000_000 + 1) if n else []:
                codes = code_points([words[i] for i in part])
                last, back = best_paths(codes, self.table, self.vocabulary, self.borders)
                # Backpointers, followed for all words at once; -1 fills the steps not needed.
                at, every, steps = np.full(len(part), n), np.arange(len(part)), []
                while at.any():
                    piece, at = np.where(at > 0, last[every, at], -1), np.where(at > 0, back[every, at], 0)
                    # A character without a piece is kept as its negative code point.
                    unknown = piece == len(self.vocabulary.pieces)
                    steps.append(np.where(unknown, -codes[every, at].astype(np.int64), self.ids[piece]))
                    steps[-1][piece < 0] = NEVER
                path = np.array(steps[::-1]).T
                numbers.append(part)
                ids.append(path[path != NEVER])
                lengths.append((path != NEVER).sum(axis=1))
        found, sizes, flat = np.concatenate(numbers), np.concatenate(lengths), np.concatenate(ids)
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[found], counts[found] = np.cumsum(sizes) - sizes, sizes
        return self._with_bytes(ragged_take(flat, starts, counts), counts)

    def _with_bytes(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Puts the bytes of characters outside the vocabulary in their places."""
        places = np.flatnonzero(ids <= 0)
        if not len(places):
            return ids, lengths
        letters, which = np.unique(-ids[places], return_inverse=True)
        as_bytes = [self.bytes[list(chr(x).encode())] for x in letters]
        sizes = np.fromiter(map(len, as_bytes), np.int64, len(as_bytes))
        widths = np.ones(len(ids), np.int64)
        widths[places] = sizes[which]
        out = np.repeat(ids, widths)
        out[out <= 0] = ragged_take(np.concatenate(as_bytes), (np.cumsum(sizes) - sizes)[which], sizes[which])
        return out, segment_sums(widths, lengths)

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text with runs of white space: those words are merged one at a time."""
        words = WORD_PIECES.findall(SPACE + text.replace(" ", SPACE))
        apart = [SPACE * 2 in w and self.vocabulary.byte_pair for w in words]
        ids, lengths = self.encode(["" if alone else w for w, alone in zip(words, apart)])
        each = np.split(ids, np.cumsum(lengths)[:-1])
        for i, word in enumerate(words):
            if apart[i]:
                each[i] = np.array([
                    x for p in merge_by_rank(word, self.ranks)[0]
                    for x in ([self.numbers[p]] if p in self.numbers else self.bytes[list(p.encode())])
                ], np.int64)
        return np.concatenate(each)


def text_encoder(vocabulary: Vocabulary) -> ChunkCodes:
    words = WordEncoder(vocabulary)
    return ChunkCodes(words.encode, words.whole, lead=" ", odd=rf"^ |{SPACE}|{WHITE_RUN}", dtype=np.int32)


def encoded_slices(batches: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """The ids of texts. Each slice is handed on at once, so those of a batch are never held together."""
    encoder = kept(vocabulary.path, lambda: text_encoder(vocabulary))
    for texts in batches:
        for part in text_slices(texts, SLICE_BYTES):
            codes, lengths = encoder(part)
            ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(codes, pa.int32()), mask=pc.is_null(part))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text column, as array<int>."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded_slices(batches, vocabulary)

    return run(text)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each id stands for: all bytes in one array, with starts and lengths."""
    pieces = [
        bytes([int(p.piece[1:-1], 16)]) if p.type == p.BYTE
        else p.piece.replace(SPACE, " ").encode() if p.type == p.NORMAL else b""
        for p in model_pieces(path).pieces
    ]
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths, lengths


def decode(ids: Column, path: str) -> Column:
    """The text that an id column stands for; bytes that form no text become U+FFFD."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        flat, starts, lengths = piece_bytes(path)
        out = []
        for i in range(0, len(lists), 256):
            part = lists.slice(i, 256)
            codes = part.flatten().to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(segment_sums(lengths[codes], sizes))
            data = ragged_take(flat, starts[codes], lengths[codes]).tobytes()
            valid = pc.is_valid(part).to_pylist()
            # The space that the model puts in front of every text is left out.
            out += [data[a + 1 : b].decode(errors="replace") if v else None for a, b, v in zip([0, *ends], ends, valid)]
        return pa.array(out, pa.string())

    return run(ids)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """The ids of every document, their number, and the text decoded from them."""
    vocabulary = load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return (
        read_table(spark, root, "documents").select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
        .select("doc_id", "ids", F.size("ids").alias("n_ids"), decode(F.col("ids"), vocabulary.path).alias("decoded"))
    )
