"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage reads what the one before has kept, and its result is written before the next one
starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, language_id, near_duplicates, secret_scan, sentence_pieces
from ledgerspark.llm.tables import free_name, read_table, stored, tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, labelled with it if they had no label; those without letters go.

    If no document is labelled, there are no languages to tell apart, and every document with a
    letter stays as it is.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = free_name(docs, "language")
    told = docs.withColumn(language, language_id.predict(F.col("text"), model)["lang_pred"])
    known = told.where(F.col(language) != language_id.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", language)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of copies and near copies: the one with the smallest id.

    Of rows that repeat an id, one stays.
    """
    classes = stored(near_duplicates.near_duplicate_classes(docs), "classes")
    copies = stored(classes.where("doc_id != class_id").select("doc_id").distinct(), "copies")
    repeated = stored(classes.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontamination.overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = stored(found.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    redacted = secret_scan.redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    vocabulary = sentence_pieces.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", sentence_pieces.encode(F.col("text"), vocabulary).alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
