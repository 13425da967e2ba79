"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns what
it makes of them: toxic documents go, one of each group of near duplicates
stays, personal data and secrets are redacted, sources are mixed and the result is packed.
Between stages the documents are stored, so a lost executor never sends the
run back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import credentials, packing, personal_data, simhash_dedup, source_mixing, toxicity
from tarmac.llm.aside import restored, set_aside
from tarmac.llm.queries import ranks_file, toxicity_model
from tarmac.llm.spans import replace_spans
from tarmac.session import new_run_dir

# Documents at least this likely to be toxic are rejected.
TOXIC = 0.5


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the given labels, accepts."""
    model = toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(set_aside(docs, "text"), model, keep_text=True)
    return restored(scored.where(F.col("score") < TOXIC), docs, ["text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    return simhash_dedup.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind and their length brought up to date."""
    found = [spans.select("doc_id", "text_hash", "kind", "start", "end")
             for spans in (personal_data.personal_spans(docs), credentials.secret_spans(docs))]
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return replace_spans(docs, found[0].unionByName(found[1])).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to twice, in training order.

    Packing takes documents as they are stored, so their order keeps the
    sources mixed and the copies of a document apart.
    """
    used = ["doc_id", "source", "text"]
    mixed = source_mixing.in_training_order(source_mixing.mix_sources(set_aside(docs, *used)))
    return restored(mixed, docs, used)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of token sequences; see ``packing.pack_documents``."""
    return packing.pack_documents(docs, ranks_file())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``tables_dir``, each stored in the shared folder and read again.

    All columns of the documents pass through every stage but the last, whatever
    their names.  Null texts count as empty and stay; rows that repeat a text go
    as its copies do.  Without documents there are no pieces.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
