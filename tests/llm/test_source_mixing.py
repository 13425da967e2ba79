"""Source mixing: weights, limits and completeness."""

import math

from pyspark.sql import functions as F

from tarmac.llm.source_mixing import find_exponent, mix_sources


def _docs(spark):
    """Made-up sources of 8,000, 1,000 and 500 documents of ten words; the smallest has no name."""
    source = F.when(F.col("id") < 8000, "web").when(F.col("id") < 9000, "books")
    return spark.range(9500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 9).alias("text"), source.alias("source"),
                                    F.lit("x").alias("block"))


def test_repeats_and_blocks(spark):
    docs = _docs(spark)
    got = mix_sources(docs, max_repeats=2.0).cache()
    n = {r.source: (r.rows, r.ids, r.most) for r in got.groupBy("source").agg(
        F.count("*").alias("rows"), F.countDistinct("doc_id").alias("ids"), F.max("epoch").alias("most")).collect()}
    assert n["web"] == (8000, 8000, 0)
    assert n[None][1] == 500 and 990 <= n[None][0] <= 1000
    # Weights follow the power law of the shares: 16 times the size is twice as few repeats.
    assert n["books"][1] == 1000 and abs(n["books"][0] - 1000 * 2 ** 0.75) < 40
    parts = got.groupBy("block").agg(F.count("*").alias("n"), F.avg((F.col("source") == "web").cast("int")).alias("web")).collect()
    assert len(parts) == 64 and max(p.n for p in parts) < 1.6 * min(p.n for p in parts)
    assert got.select("block").dtypes == [("block", "int")]


def test_budget_and_entropy(spark):
    sources = spark.createDataFrame([(80_000,), (10_000,), (5_000,)], "tokens bigint")
    a = find_exponent(sources, min_entropy=0.9)
    w = [t ** a for t in (80_000, 10_000, 5_000)]
    assert abs(-sum(x / sum(w) * math.log(x / sum(w)) for x in w) - 0.9) < 1e-3
    few = mix_sources(_docs(spark), budget=38_000, max_repeats=None, min_entropy=math.log(3) - 1e-9).groupBy("source").count().collect()
    assert all(abs(r["count"] - 667) < 60 for r in few)


def test_text_without_blanks_counts_in_full(spark):
    # Two made-up sources of the same size in bytes, one without blanks.
    docs = spark.range(200).selectExpr("id as doc_id", "if(id % 2 = 0, repeat('a b c ', 100), repeat('\u6587\u5b57', 100)) as text", "id % 2 as source")
    assert mix_sources(docs).count() == 200


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "x y", "a"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(docs)
    assert got.where("epoch = 0").count() == 4 and got.select(docs.columns).distinct().count() == 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_tiny_documents_beside_very_long_ones_are_drawn(spark):
    # Made-up sources, each of one long and one empty document.
    docs = spark.range(24).selectExpr("id as doc_id", "if(id < 12, repeat('w ', 1500000), '') as text", "id % 12 as source")
    assert mix_sources(docs).where("epoch = 0").count() == 24
