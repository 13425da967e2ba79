"""The three monthly marts, built from additive measures.

Every mart figure is either an additive measure (counts, sums) or a formula
over additive measures, so all three marts can be rolled up from one
"flight cube": the enriched flights aggregated once at the union of the
marts' group keys.  The fact table is then scanned and shuffled once per
refresh; the cube holds one row per (month, carrier, origin) combination and
does not grow with the number of flights.  Each mart is also available
directly from enriched flights, through the same formulas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import dominant_cause, month_trunc, pct, round_half_away
from tarmac.schemas import (
    AIRLINE_COLUMNS,
    AIRLINE_KEYS,
    AIRPORT_COLUMNS,
    AIRPORT_KEYS,
    CAUSE_COLUMNS,
    CAUSE_KEYS,
    CAUSES,
)

CUBE_KEYS = list(dict.fromkeys(AIRLINE_KEYS + AIRPORT_KEYS))

# Additive measures of a group of enriched (or staged) flights.
COUNT_MEASURES = ["n_rows", "n_cancelled", "n_delayed", "n_on_time", "n_both"]
SUM_MEASURES = (["delayed_dep_delay_sum"]
                + [f"all_{short}" for _, _, short in CAUSES]
                + [f"delayed_{short}" for _, _, short in CAUSES])
MEASURES = COUNT_MEASURES + SUM_MEASURES


def measure_columns() -> list[Column]:
    """Aggregate expressions producing the additive measures of a group."""
    cancelled, delayed = F.col("is_cancelled"), F.col("is_delayed")
    cols = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(cancelled).alias("n_cancelled"),
        F.count_if(delayed).alias("n_delayed"),
        F.count_if(~cancelled & ~delayed).alias("n_on_time"),
        F.count_if(cancelled & delayed).alias("n_both"),
        F.sum(F.when(delayed, F.col("dep_delay_min"))).alias("delayed_dep_delay_sum"),
    ]
    cols += [F.sum(F.col(column)).alias(f"all_{short}") for _, column, short in CAUSES]
    cols += [F.sum(F.when(delayed, F.col(column))).alias(f"delayed_{short}") for _, column, short in CAUSES]
    return cols


def with_flight_month(flights: DataFrame) -> DataFrame:
    return flights.withColumn("flight_month", month_trunc("flight_date"))


def flight_cube(enriched: DataFrame, keys=CUBE_KEYS) -> DataFrame:
    """Additive measures of enriched flights per ``keys`` (NULLs group as values).

    A hash aggregate with a partial (map-side) phase: a hot carrier or
    airport is reduced to one row per task before anything is shuffled.
    """
    return with_flight_month(enriched).groupBy(*keys).agg(*measure_columns())


def roll_up(cube: DataFrame, keys) -> DataFrame:
    """Re-aggregate a cube to coarser keys; sums of NULL-only groups stay NULL, counts of nothing are 0."""
    counts = [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in COUNT_MEASURES]
    return cube.groupBy(*keys).agg(*counts, *[F.sum(m).alias(m) for m in SUM_MEASURES])


def measures_by(flights: DataFrame, keys) -> DataFrame:
    """Additive measures per ``keys`` of enriched flights, or of a cube already made from them."""
    return roll_up(flights, keys) if "n_rows" in flights.columns else flight_cube(flights, keys)


def mean_delay(m_sum="delayed_dep_delay_sum", m_n="n_delayed") -> Column:
    """Mean departure delay of delayed rows; NULL when there are none."""
    return F.when(F.col(m_n) > 0, F.col(m_sum) / F.col(m_n))


def airline_from_measures(measures: DataFrame) -> DataFrame:
    """Carrier-month mart from measures keyed by the airline keys."""
    on_time_pct = round_half_away(pct("n_on_time", "n_rows"), 1)
    scored = measures.select(
        *AIRLINE_KEYS,
        F.col("n_rows").alias("total_flights"),
        F.col("n_cancelled").alias("cancelled_flights"),
        F.col("n_delayed").alias("delayed_flights"),
        F.col("n_on_time").alias("on_time_flights"),
        on_time_pct.alias("on_time_pct"),
        round_half_away(pct("n_cancelled", "n_rows"), 2).alias("cancellation_pct"),
        round_half_away(mean_delay(), 1).alias("avg_delay_min_delayed"),
        *[round_half_away(F.col(f"all_{short}"), 0).alias(f"total_{short}_delay_min")
          for _, _, short in CAUSES],
    )
    return with_mom_change(scored).select(*AIRLINE_COLUMNS)


def with_mom_change(scored: DataFrame) -> DataFrame:
    """on_time_pct minus the same carrier's previous row by month (gaps not filled)."""
    w = Window.partitionBy("carrier_code").orderBy(F.col("flight_month").asc_nulls_first())
    change = F.col("on_time_pct") - F.lag("on_time_pct").over(w)
    return scored.withColumn("on_time_pct_mom_change", round_half_away(change, 1))


def airport_from_measures(measures: DataFrame) -> DataFrame:
    """Origin-airport-month mart from measures keyed by the airport keys."""
    return measures.select(
        *AIRPORT_KEYS,
        F.col("n_rows").alias("total_departures"),
        F.col("n_delayed").alias("delayed_departures"),
        round_half_away(pct("n_delayed", "n_rows"), 1).alias("delay_rate_pct"),
        round_half_away(mean_delay(), 1).alias("avg_delay_min"),
        dominant_cause("all_late_aircraft", "all_carrier", "all_weather", "all_nas")
        .alias("dominant_delay_cause"),
    ).select(*AIRPORT_COLUMNS)


def causes_from_measures(measures: DataFrame) -> DataFrame:
    """Delay-cause month mart from measures keyed by month: delayed rows only."""
    rounded = {short: round_half_away(F.col(f"delayed_{short}"), 0) for _, _, short in CAUSES}
    out = measures.where(F.col("n_delayed") > 0).select(
        *CAUSE_KEYS, *[rounded[short].alias(f"{short}_delay_min") for _, _, short in CAUSES])
    total = None
    for _, _, short in CAUSES:
        part = F.col(f"{short}_delay_min")
        total = part if total is None else total + part
    out = out.withColumn("total_delay_min", total)
    shares = {f"{short}_pct": round_half_away(pct(f"{short}_delay_min", "total_delay_min"), 1)
              for short in ("late_aircraft", "carrier", "weather", "nas")}
    return out.withColumns(shares).select(*CAUSE_COLUMNS)


def airline_performance(enriched: DataFrame) -> DataFrame:
    """Monthly carrier scorecard (17 columns), unsorted."""
    return airline_from_measures(flight_cube(enriched, AIRLINE_KEYS))


def airport_delays(enriched: DataFrame) -> DataFrame:
    """Monthly origin-airport delays (12 columns), unsorted."""
    return airport_from_measures(flight_cube(enriched, AIRPORT_KEYS))


def delay_causes(enriched: DataFrame) -> DataFrame:
    """Monthly delay-cause minutes and shares over delayed flights (11 columns), unsorted."""
    delayed = enriched.where(F.col("is_delayed"))
    return causes_from_measures(flight_cube(delayed, CAUSE_KEYS))


def marts_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """All three marts rolled up from one cube at ``CUBE_KEYS``."""
    return {
        "airline_performance": airline_from_measures(roll_up(cube, AIRLINE_KEYS)),
        "airport_delays": airport_from_measures(roll_up(cube, AIRPORT_KEYS)),
        "delay_causes": causes_from_measures(roll_up(cube, CAUSE_KEYS)),
    }


def airline_order() -> list[Column]:
    """Newest month first (NULL month last), then best on-time rate."""
    return [F.col("flight_month").desc_nulls_last(), F.col("on_time_pct").desc_nulls_last()]


def airport_order() -> list[Column]:
    """Newest month first (NULL month last), then worst delay rate."""
    return [F.col("flight_month").desc_nulls_last(), F.col("delay_rate_pct").desc_nulls_last()]


def cause_order() -> list[Column]:
    """Oldest month first, a NULL month before all others."""
    return [F.col("flight_month").asc_nulls_first()]


def sort_airlines(mart: DataFrame) -> DataFrame:
    return mart.orderBy(*airline_order())


def sort_airports(mart: DataFrame) -> DataFrame:
    return mart.orderBy(*airport_order())


def sort_causes(mart: DataFrame) -> DataFrame:
    return mart.orderBy(*cause_order())
