"""The stages that turn documents into a training corpus."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def test_documents_without_labels_stay_in_the_corpus(spark):
    texts = ["plain words", "слово", "12 34 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in enumerate(texts)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def invented(rng, n):
    """Made-up words."""
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def test_unlabelled_documents_get_the_language_told(spark):
    english, german = "the cat and the dog went there", "der hund und die katze gingen dorthin"
    rows = [(i, (english, german)[i % 2], ("en", "de")[i % 2], "x", 9) for i in range(60)]
    rows += [(60, english, None, "x", 9), (61, german, None, None, None), (62, "12 ...", "en", "x", 6)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "language")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert len(kept) == 62 and (kept[60], kept[61]) == ("en", "de")


def test_one_document_of_each_class_stays(spark):
    rng = random.Random(1)
    base, other = invented(rng, 80), invented(rng, 80)
    texts = {5: base, 3: [*base[:40], "new", *base[41:]], 9: base, 4: other}
    rows = [(i, " ".join(t), "en", "x", 1) for i, t in texts.items()] + [(4, " ".join(other), "en", "x", 1), (7, None, None, None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7]


def test_documents_with_benchmark_passages_go(spark, scratch):
    rng = random.Random(2)
    item, clean = invented(rng, 60), invented(rng, 200)
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leaked = clean[:100] + item + clean[100:]
    docs = spark.createDataFrame([(1, " ".join(clean), "en", "x", 1), (2, " ".join(leaked), "en", "x", 1), (3, None, None, None, None)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()) == [1, 3]


def test_secrets_are_redacted(spark):
    # Made-up credentials.
    rows = [(1, "my password: hunter22 ok", "en", "x", 24), (2, "plain words", "en", "x", 11), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert found == {1: ("my [SECRET] ok", 14), 2: ("plain words", 11), 3: (None, None)}
    without = corpus_pipeline.redact_secrets(spark, docs.withColumnRenamed("n_chars", "spans"), "")
    assert without.columns == ["doc_id", "text", "lang", "source", "spans"] and without.count() == 3


def test_all_stages_run_on_odd_documents(spark, data_root):
    ids = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert ids.columns == ["doc_id", "lang", "source", "ids"] and ids.count() > 0
