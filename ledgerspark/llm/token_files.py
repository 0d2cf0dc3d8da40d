"""Token ids of a corpus in binary files, with Elias-Fano coded document boundaries.

The ids of all documents follow one another in ascending order of doc_id, each document
closed by an end id. A file is a sequence of blocks, each followed by a line break:

    header      magic, bytes of the block, ids, documents, documents without doc_id, bytes an id
    boundaries  Elias-Fano: where each document ends within the block
    doc_ids     Elias-Fano
    ids         unsigned 16 or 32 bits each, little-endian

The files are written by Spark's own file sink, so failed or repeated tasks leave no part of
a file, and any file system that Spark reaches will do. A null text counts as empty.
Documents without a doc_id come first.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from . import elias_fano
from .chunks import ChunkCodes, kept, text_slices
from .tables import read_table, stored, tokenizer_file

HEADER = struct.Struct("<4sQQQQB")
MAGIC = b"TOKF"
BLOCK_IDS = 250_000  # ids after which a block is closed; a longer document has its own
BLOCKS_PER_FILE = 256


def text_encoder(path: str) -> ChunkCodes:
    """Ids by the tokenizers library, which also finds special tokens that stand in a text.

    A space and letters, with or without a single punctuation mark behind, are what the
    tokenizer's own splitting keeps together, so they go straight to its merging model.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    # A Spark task has one core, and each thread of the library would keep memory of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    merge = tokenizer.model.tokenize
    as_bytes = byte_letters(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
    marks = {m: tokenizer.encode(m, add_special_tokens=False).ids for m in ".,;:!?"}

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[list[int]] = []
        other = []
        for chunk in chunks:
            mark = marks.get(chunk[-1:], [])
            word = chunk[1:-1] if mark else chunk[1:]
            if chunk[:1] == " " and word.isalpha():
                word = word if word.isascii() else word.encode().decode("latin-1").translate(as_bytes)
                ids.append([t.id for t in merge("Ġ" + word)] + mark)
            else:
                other.append(len(ids))
                ids.append([])
        for i, found in zip(other, tokenizer.encode_batch_fast([chunks[i] for i in other], add_special_tokens=False)):
            ids[i] = found.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    return ChunkCodes(encode, lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32), dtype=np.uint32)


def byte_letters(splitter) -> dict[int, str]:
    """The letters that stand for the bytes from 128 on in a byte-level vocabulary."""
    out = {}
    for code in [*range(0x80, 0x800, 0x40), *range(0x80, 0xC0), *range(0x800, 0x10000, 0x800), *range(0x10000, 0x110000, 0x10000)]:
        if not 0xD800 <= code < 0xE000:
            letters = splitter.pre_tokenize_str(chr(code))[0][0]
            out.update(zip(chr(code).encode(), letters))
    return out


def pack_block(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    codes = np.concatenate([np.zeros(0, np.uint32), *ids])
    width = 2 if codes.max(initial=0) < 1 << 16 else 4
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    body = elias_fano.encode(np.cumsum(lengths)) + elias_fano.encode(known) + codes.astype(f"<u{width}").tobytes()
    size = HEADER.size + len(body)
    return HEADER.pack(MAGIC, size, len(codes), len(ids), len(ids) - len(known), width) + body


@dataclass
class Block:
    """A block of a token file, read in place."""

    ends: elias_fano.Sequence
    doc_ids: elias_fano.Sequence
    without_id: int
    ids: np.ndarray

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]


def read_blocks(data: bytes) -> Iterator[Block]:
    at = 0
    while at < len(data):
        magic, size, n_ids, _, without_id, width = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError(f"no block at byte {at}")
        ends = elias_fano.Sequence(data, at + HEADER.size)
        doc_ids = elias_fano.Sequence(data, ends.end)
        yield Block(ends, doc_ids, without_id, np.frombuffer(data, f"<u{width}", n_ids, doc_ids.end))
        at += size + 1  # and the line break


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Write the ids of the columns doc_id and text to the new folder ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(vocabulary, lambda: text_encoder(vocabulary))
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for part in text_slices(batch.column(1)):
                codes, lengths = encoder(part)
                ends = np.cumsum(lengths)
                # The end id follows the last id of each document.
                codes = np.insert(codes, ends, end_id)
                ends += np.arange(1, len(ends) + 1)
                for own in np.split(codes, ends[:-1]):
                    if ids and held + len(own) > BLOCK_IDS:
                        yield pa.RecordBatch.from_arrays([pa.array([pack_block(doc_ids, ids)], pa.binary())], ["block"])
                        doc_ids, ids, held = [], [], 0
                    doc_ids.append(next(names))
                    ids.append(own)
                    held += len(own)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack_block(doc_ids, ids)], pa.binary())], ["block"])

    (
        documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
        .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A row for each document in the files: its place, number of ids and their checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch.path, batch.content):
                start = 0
                for block in read_blocks(data):
                    ends = block.ends.all()
                    starts = np.concatenate([[0], ends[:-1]])
                    codes = block.ids.astype("<u4")
                    yield pd.DataFrame({
                        "file": name,
                        "doc_id": pd.array([None] * block.without_id + block.doc_ids.all().tolist(), "Int64"),
                        "start": start + starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(codes[a:b]) for a, b in zip(starts, ends)],
                    })
                    start += len(codes)

    found = stored(
        spark.read.format("binaryFile").load(path).select("path", "content")
        .mapInPandas(read, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"),
        "token-places",
    )
    files = found.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.join(files.select("file", F.coalesce(before, F.lit(0)).alias("before")), "file")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenize_to_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files, and where each one stands in them."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_documents(spark, path)
