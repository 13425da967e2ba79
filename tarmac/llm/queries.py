"""Corpus queries: functions of (spark, tables_dir) that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (collocations, credentials, language_id, order_minhash, packing, personal_data, quality, simhash_dedup,
                        source_mixing, toxicity, url_filter, vector_search)
from tarmac.llm.spans import listed


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a row falls into fold ``fold`` of ``folds`` by the checksum of its id; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash_dedup.simhash_classes(_table(spark, tables_dir, "documents"))


def ranks_file() -> str:
    """Ranks of the 50k byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 1,024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold(3, 1)
    trees = language_id.train(docs.where(~held_out).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), trees).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good text; a fifth of them is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold(5, 0)
    trusted = _table(spark, tables_dir, "labels").where(~held_out & (F.col("quality") == 1))
    model = quality.train(docs.where(~held_out), trusted)
    scored = quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model that has seen no document of the held-out fifth."""
    return toxicity.train(docs.where(~in_fold(5, 0)), labels.where(~in_fold(5, 0)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of them is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", in_fold(5, 0).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-MinHash fingerprint of every document and of an edited copy, with their likeness."""
    found = order_minhash.edit_likeness(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", order_minhash.as_text(F.col("signature")).alias("fingerprint"),
                        order_minhash.as_text(F.col("edited_signature")).alias("edited_fingerprint"), "near_edited", "near_next")


def _span_digest(spans: DataFrame, kinds: list[str], base: list[str], certain: Column) -> DataFrame:
    """Per document: counts of the base kinds, a checksum over the certain base spans and all spans as text."""
    own = F.col("kind").isin(base) & certain
    counts = [F.count_if((F.col("kind") == k) & certain).alias(f"n_{k}") for k in base]
    return spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), *counts,
                                    F.sha2(listed(kinds, own), 256).alias("base_sha256"), listed(kinds).alias("spans")).drop("row")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and all spans with their positions."""
    found = personal_data.personal_spans(_table(spark, tables_dir, "documents"))
    return _span_digest(found, personal_data.KINDS, personal_data.CERTAIN, F.col("certain"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, and all spans with their positions."""
    found = credentials.secret_spans(_table(spark, tables_dir, "documents"))
    return _span_digest(found, credentials.KINDS, credentials.STRONG, F.lit(True))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of all documents, with small sources repeated up to twice."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(docs).select("doc_id", "source", "epoch", "block", "place")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by inner product of components in 64ths."""
    vectors = vector_search.whole_vectors(_table(spark, tables_dir, "embeddings"), 64)
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words depend on each other most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


# Which sections of which hosts to keep.
URL_RULES = """
allow com/
block example.com/en/
allow www.example.com/en/
block net/es/
block net/fr/
"""


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by the rules and where they are silent by what was learned from them."""
    return url_filter.judge(_table(spark, tables_dir, "pages"), url_filter.parse_rules(URL_RULES))
