"""The corpus pipeline keeps clean documents and applies each stage's decision."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf01).checkpoint()
        counts.append(docs.count())
        assert name == "packing" or docs.columns == columns
    start, clean, distinct, redacted, mixed, _ = counts
    assert 0.7 * start < clean < start and 0.7 * clean < distinct < clean
    assert redacted == distinct and distinct <= mixed <= 2 * distinct


def test_odd_rows_and_clashing_columns(spark, sf01):
    # Made-up documents with a made-up secret; the extra columns have names that operators use for their own work.
    extra = ["_source", "_cell", "block", "epoch", "place", "score", "_text_hash", "_id", "_hash", "_spans", "_bytes", "rest", "row", "kind", "start"]
    texts = [None, "", "plain words", "plain words", "write to jo.doe@example.org or token = 1eb9c654e721b4f812088970", "x " * 30_000]
    rows = [(i, t, "en", "web" if i % 2 else None, len(t or ""), *[f"{c} {i}" for c in extra]) for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id", None, None, None, *[None] * len(extra))]
    fields = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in extra)
    for given in (rows, []):
        docs = spark.createDataFrame(given, fields)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf01).checkpoint()
            assert docs.schema.simpleString() == spark.createDataFrame([], fields).schema.simpleString(), name
            for r in docs.where("doc_id is not null").collect():
                assert [r[c] for c in extra] == [f"{c} {r.doc_id}" for c in extra], name
        kept = {r.doc_id: r.text for r in docs.collect()}
        # Null and empty texts are copies of each other, and so are the two that are alike.
        assert set(kept) == ({0, 2, 4, 5, None} if given else set())
        assert not given or kept[4] == "write to [EMAIL] or [ASSIGN]"
        assert (corpus_pipeline.pack(spark, docs, sf01).count() > 0) == bool(given)


def test_copies_of_a_document_are_packed_apart(spark, tmp_path):
    # Made-up documents; the small source is drawn twice.
    docs = spark.range(6600).selectExpr("id as doc_id", "repeat('word ', cast(10 + id % 5 as int)) as text",
                                        "if(id < 6000, 'web', 'books') as source")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").where("start = 0").cache()
    copies = pieces.groupBy("doc_id").agg(F.count("*").alias("n"), F.countDistinct("sequence_id").alias("sequences")).where("n > 1")
    drawn_twice, together = copies.agg(F.count("*"), F.count_if(F.col("sequences") == 1)).first()
    assert drawn_twice > 550 and together < 0.03 * drawn_twice
