"""Encoders that work chunk by chunk against the libraries' own results, and file formats."""

import os
import time
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.llm import elias_fano, sentence_pieces, token_files
from ledgerspark.llm.chunks import string_hashes

ODD = ["", " a", "a ", "  two  spaces   x", "\n", "\t tab", " ", "I'll don't. it's", "a.b,c x²", "▁ mark", "日本語 \U0001F600\n\nx", "x" * 3000]


def invented(n):
    """Made-up texts over few letters, so that merges compete."""
    rng = random.Random(5)
    letters = "abcdet hn sriö1\n.,eé ß’'s日本ж\U0001F600 \t▁"
    return ["".join(rng.choice(letters) for _ in range(70)) for _ in range(n)]


def per_text(coder, texts):
    codes, lengths = coder(pa.array(texts))
    return [list(map(int, x)) for x in np.split(codes, np.cumsum(lengths)[:-1])]


def test_piece_ids_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    texts = ODD + invented(400)
    library = SentencePieceProcessor(model_file=path)
    assert per_text(sentence_pieces.text_encoder(sentence_pieces.load_vocabulary(path)), texts) == [library.encode(t) for t in texts]


def test_long_rows_of_spaces_are_encoded_quickly():
    from sentencepiece import SentencePieceProcessor

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    texts = ["a" + " " * n + "b" for n in (17, 4_001, 100_000)]
    encoder = sentence_pieces.text_encoder(sentence_pieces.load_vocabulary(path))
    start = time.monotonic()
    found = per_text(encoder, texts)
    assert time.monotonic() - start < 5
    assert found == [SentencePieceProcessor(model_file=path).encode(t) for t in texts]


def test_byte_level_ids_equal_the_library():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = [*ODD, "a<|endoftext|>b", "a <|endoftext|> b\n<|endoftext|>", *invented(400)]
    assert per_text(token_files.text_encoder(path), texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_decoding_returns_every_text(spark):
    rows = [(i, t) for i, t in enumerate([None, *ODD, *invented(50)])]
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ids = df.withColumn("ids", sentence_pieces.encode(F.col("text"), sentence_pieces.load_vocabulary(path)))
    # The library's own mark for a space is read back as a space.
    expected = [(i, t and t.replace("▁", " ")) for i, t in rows]
    assert sorted(ids.select("doc_id", sentence_pieces.decode(F.col("ids"), path)).collect()) == expected


@given(st.lists(st.integers(-(2**40), 2**40), max_size=700))
@settings(max_examples=60, deadline=None)
def test_elias_fano_round_trip(values):
    values.sort()
    found = elias_fano.Sequence(b"xy" + elias_fano.encode(np.array(values, np.int64)), 2)
    assert found.all().tolist() == values
    assert [found[i] for i in range(0, len(values), 37)] == values[::37]


def test_elias_fano_is_small():
    ends = np.cumsum(np.full(10_000, 700))
    assert len(elias_fano.encode(ends)) < 1.6 * len(ends)


def test_token_files_hold_all_documents_in_order(spark, scratch):
    from tokenizers import Tokenizer

    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(vocabulary)
    rows = [(7, "b a"), (-3, None), (5, ""), (2**40, "x y z"), (8, "b a")]
    df = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long").repartition(3)
    token_files.write_token_files(df, f"{scratch}/tokens", vocabulary)
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_documents(spark, f"{scratch}/tokens").collect())) == expected


def test_empty_table_gives_empty_files(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, f"{scratch}/tokens", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert token_files.read_documents(spark, f"{scratch}/tokens").count() == 0


def test_one_document_of_a_block_is_read_alone():
    ids = [np.array([5, 0], np.uint32), np.array([70_000, 1, 0], np.uint32)]
    (block,) = token_files.read_blocks(token_files.pack_block([None, 4], ids) + b"\n")
    assert block.document(1).tolist() == [70_000, 1, 0] and block.without_id == 1 and block.doc_ids.all().tolist() == [4]


def test_string_hashes_tell_strings_apart():
    texts = sorted({*ODD, *invented(3000), *("a" * n for n in range(200)), *(f"{i}" for i in range(50_000))})
    assert len(np.unique(string_hashes(pa.array(texts, pa.large_string())))) == len(texts)
    assert (string_hashes(pa.array(texts, pa.large_string())[5:9]) == string_hashes(pa.array(texts[5:9], pa.large_string()))).all()


@pytest.mark.parametrize("text", ["aaaa aaa", "the then therein"])
def test_merged_pairs_stay_apart(text):
    vocabulary = sentence_pieces.load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    number = {p: i for i, p in enumerate(vocabulary.pieces)}
    assert not vocabulary.apart(np.array([number["t"]]), np.array([number["h"]]))[0]


def test_ids_are_handed_on_slice_by_slice(monkeypatch):
    vocabulary = sentence_pieces.load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = ["one text of many", None, "", "two  spaces", "another text"] * 40
    whole = pa.concat_arrays(list(sentence_pieces.encoded_slices(iter([pa.array(texts)]), vocabulary)))
    monkeypatch.setattr(sentence_pieces, "SLICE_BYTES", 100)
    slices = list(sentence_pieces.encoded_slices(iter([pa.array(texts)]), vocabulary))
    assert max(map(len, slices)) < 20
    assert pa.concat_arrays(slices).equals(whole) and whole[:3].to_pylist()[1:] == [None, []]
