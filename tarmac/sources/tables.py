"""Reading the pipeline's tables with fixed schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder (``<dir>/<name>.parquet``) with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw flights table: 28 source columns plus the load period."""
    return read_table(spark, tables_dir, "ontime_rows")


def read_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "carriers")


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports")
