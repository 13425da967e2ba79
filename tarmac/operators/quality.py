"""Data-quality checks.  Each returns a DataFrame of findings; a gate raises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import month_trunc
from tarmac.operators.lookup import size_checked_broadcast
from tarmac.schemas import CANCELLATION_CODES, CARRIER_GROUPS, CAUSES, DELAY_CATEGORIES, DOMINANT_CAUSES

# Columns the pipeline declares never NULL, per relation.
NOT_NULL_COLUMNS = [
    ("staged_flights", ["flight_date", "carrier_code", "origin_airport_code", "dest_airport_code"]),
    ("airline_performance", ["flight_month", "carrier_code"]),
    ("airport_delays", ["origin_airport_code"]),
    ("delay_causes", ["flight_month"]),
]

# Columns of staged flights that the checks and the marts read.
CHECKED_FLIGHT_COLUMNS = [
    "flight_date", "carrier_code", "origin_airport_code", "origin_city", "origin_state", "dest_airport_code",
    "dep_delay_min", "is_cancelled", "cancellation_code", "is_delayed", "delay_category",
    *[column for _, column, _ in CAUSES],
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(relation: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: relation, column_name, failures (NULL count), passed."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, failures)")
    return long.select(F.lit(relation).alias("relation"), "column_name",
                       F.col("failures").cast("long").alias("failures"),
                       (F.col("failures") == 0).alias("passed"))


def check_not_null(relations: dict[str, DataFrame]) -> DataFrame:
    """The eight declared not-null checks over staged flights and the marts."""
    return _union_all([null_counts(rel, relations[rel], cols) for rel, cols in NOT_NULL_COLUMNS])


def repeated_values(relation: str, df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, as text, with their counts."""
    value = F.col(column)
    text = F.date_format(value, "yyyy-MM-dd") if dict(df.dtypes)[column] == "date" else value.cast("string")
    return (df.where(value.isNotNull()).groupBy(text.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def check_unique(causes: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Repeated causes-mart months and repeated dimension keys."""
    return _union_all([
        repeated_values("delay_causes", causes, "flight_month"),
        repeated_values("carriers", carriers, "carrier_code"),
        repeated_values("airports", airports, "airport_code"),
    ])


def unaccepted_values(relation: str, df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    value = F.col(column)
    return (df.where(value.isNotNull() & ~value.isin(accepted))
            .groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def check_accepted_values(staged: DataFrame, carriers: DataFrame, airport_mart: DataFrame) -> DataFrame:
    """Values outside the accepted lists (NULL is not checked)."""
    return _union_all([
        unaccepted_values("staged_flights", staged, "delay_category", DELAY_CATEGORIES),
        unaccepted_values("staged_flights", staged, "cancellation_code", CANCELLATION_CODES),
        unaccepted_values("carriers", carriers, "carrier_group", CARRIER_GROUPS),
        unaccepted_values("airport_delays", airport_mart, "dominant_delay_cause", DOMINANT_CAUSES),
    ])


def unmatched_codes(staged: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes of staged flights unknown to the dimensions.

    Flights are counted per (role, code) first - a partial aggregate, so a hot
    code costs one row per task - and only the counts meet the dimension keys.
    """
    per_code = (staged.selectExpr(
        "stack(3, 'carrier', carrier_code, 'origin', origin_airport_code, "
        "'dest', dest_airport_code) AS (role, code)")
        .where(F.col("code").isNotNull())
        .groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights")))
    known = _union_all([
        carriers.select(F.lit("carrier").alias("role"), F.col("carrier_code").alias("code")),
        airports.select(F.lit("origin").alias("role"), F.col("airport_code").alias("code")),
        airports.select(F.lit("dest").alias("role"), F.col("airport_code").alias("code")),
    ]).where(F.col("code").isNotNull()).distinct()
    return per_code.join(size_checked_broadcast(known), ["role", "code"], "left_anti")


def mart_reconciliation(staged: DataFrame, enriched: DataFrame, airline: DataFrame,
                        airport: DataFrame) -> DataFrame:
    """Per flight month: staged and enriched rows against both marts' totals."""
    def per_month(df, date_col, measure, name):
        month = month_trunc(date_col) if date_col == "flight_date" else F.col(date_col)
        value = F.count(F.lit(1)) if measure is None else F.sum(measure)
        return df.groupBy(month.alias("flight_month")).agg(value.alias(name))

    s = per_month(staged, "flight_date", None, "staged_rows")
    e = per_month(enriched, "flight_date", None, "enriched_rows")
    a = per_month(airline, "flight_month", "total_flights", "airline_total")
    p = per_month(airport, "flight_month", "total_departures", "airport_total")

    def nsjoin(left, right):
        j = left.join(right, left.flight_month.eqNullSafe(right.flight_month), "left")
        return j.drop(right.flight_month)

    out = nsjoin(nsjoin(nsjoin(s, e), a), p)
    agrees = F.coalesce((F.col("airline_total") == F.col("enriched_rows"))
                        & (F.col("airport_total") == F.col("enriched_rows")), F.lit(False))
    return out.select("flight_month", "staged_rows", "enriched_rows", "airline_total",
                      "airport_total", agrees.alias("agrees"))


def quality_gate_results(nulls: dict[str, dict[str, int]], causes: DataFrame) -> DataFrame:
    """The nine declared checks: eight not-null checks and unique causes months.

    ``nulls`` has the NULLs per relation and column, as counted when they were written.
    """
    counted = [(f"not_null_{rel}_{c}", nulls[rel][c], nulls[rel][c] == 0) for rel, columns in NOT_NULL_COLUMNS for c in columns]
    nn = causes.sparkSession.createDataFrame(counted, "check_name string, failures bigint, passed boolean")
    months = causes.where(F.col("flight_month").isNotNull())
    repeated = (months.groupBy("flight_month").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("failures")))
    uq = repeated.select(F.lit("unique_delay_causes_flight_month").alias("check_name"),
                         F.col("failures").cast("long").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))
    return nn.unionByName(uq)


class QualityGateError(RuntimeError):
    """Raised when a declared data-quality check fails."""


def enforce(results: DataFrame) -> None:
    """Raise when any check in ``results`` (check_name, failures, passed) failed."""
    failed = results.where(~F.col("passed")).select("check_name").collect()
    if failed:
        names = ", ".join(r.check_name for r in failed)
        raise QualityGateError(f"data-quality checks failed: {names}")
