"""Continuous ingestion of archives as they arrive, exactly once per file.

A stream over a landing folder, or over a growing table of delivered files,
hands each micro-batch of new archives to the same unpack-and-judge step the
batch jobs use, and appends the usable ones to the raw flights table.  Which
files were taken is kept in the stream's checkpoint.  A batch that is replayed
after a crash passes over the files that its earlier attempt has loaded.  A
second path with the same bytes is a new file and lands again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.refresh import unpack_delivery
from tarmac.plans.warehouse import Warehouse
from tarmac.schemas import ARCHIVES_SCHEMA, REQUIRED_COLUMNS
from tarmac.sources import archives as ar

STREAM_COLUMNS = ["path", *REQUIRED_COLUMNS, "year", "month"]

# Schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


# Name under which the stream's files are loaded into the raw table.
JOB = "stream"


def rejects_path(wh: Warehouse) -> str:
    return f"{wh.root}/stream/rejects"


def _ingest_batch(wh: Warehouse):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        d = unpack_delivery(wh, batch)
        wh.append_raw(ar.raw_rows_of(d.usable_records()), JOB)
        reason = F.when(F.col("zip_status") != "ok", F.col("zip_status")).when(
            F.size("missing") > 0, F.lit("missing_columns")).otherwise(F.lit("bad_value"))
        rejected = d.report.where(~F.col("usable")).select(
            "path", "modification_time", reason.alias("reason"), F.lit(batch_id).alias("batch_id"))
        (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rejects_path(wh)))
    return ingest


def landing_folder(spark: SparkSession, folder: str, files_per_batch: int = 16) -> DataFrame:
    """Stream of the archives in ``folder``, oldest first."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.zip")
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))


def delivered_files(spark: SparkSession, table: str, files_per_batch: int = 16) -> DataFrame:
    """Stream of the archives in a Parquet table with one row per delivered file, oldest part of the table first.

    ``files_per_batch`` bounds the table's own files in a micro-batch.
    """
    folder, name = table.rstrip("/").rsplit("/", 1)
    # The pattern lets the table be one file or a folder of files.
    return (spark.readStream.schema(ARCHIVES_SCHEMA)
            .option("pathGlobFilter", "*.parquet")
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(f"{folder}/{name}*"))


def start_landing_stream(archives: DataFrame, wh: Warehouse, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start loading a stream of archives into the raw flights table.

    ``available_now`` processes what has arrived and stops (a scheduled
    catch-up); otherwise the query keeps watching for new files.
    """
    writer = archives.writeStream.foreachBatch(_ingest_batch(wh)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_records(wh: Warehouse) -> DataFrame:
    """Everything the stream has landed: path, the 28 raw columns, year and month."""
    return wh.loads_of(JOB).select(*STREAM_COLUMNS)


def rejected_files(wh: Warehouse) -> DataFrame:
    """Archives the stream refused, with the reason."""
    return wh.spark.read.parquet(rejects_path(wh)).select("path", "modification_time", "reason", "batch_id")
