"""Tables behind the dashboard pages.

Across months, rates are recomputed from summed counts and means from the
summed delay minutes of all delayed flights: a percentage is never averaged.
Where a function takes ``enriched`` flights, it also takes a flight cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import dominant_cause, pct, round_half_away
from tarmac.operators.marts import mean_delay, measures_by
from tarmac.operators.sequence import rank_desc
from tarmac.schemas import AIRPORT_COLUMNS, CAUSES


def executive_kpis(enriched: DataFrame) -> DataFrame:
    """One row: flights, on-time rate, mean delay and cancellation rate."""
    m = measures_by(enriched, [])
    return m.select(
        F.col("n_rows").alias("total_flights"),
        round_half_away(pct("n_on_time", "n_rows"), 1).alias("on_time_pct"),
        round_half_away(mean_delay(), 1).alias("avg_delay_min"),
        round_half_away(pct("n_cancelled", "n_rows"), 2).alias("cancellation_pct"),
    )


def on_time_trend(airline: DataFrame, carriers: list[str] | None = None) -> DataFrame:
    """On-time rate per carrier and month; optionally only some carriers."""
    out = airline.select("flight_month", "carrier_code", "carrier_name", "carrier_group", "on_time_pct")
    if carriers is not None:
        out = out.where(F.col("carrier_code").isin(list(carriers)))
    return out


def carrier_ranking(enriched: DataFrame) -> DataFrame:
    """Carriers ranked by whole-history on-time rate; ties share a rank."""
    m = measures_by(enriched, ["carrier_code", "carrier_name", "carrier_group"])
    scored = m.select(
        "carrier_code", "carrier_name", "carrier_group",
        F.col("n_rows").alias("total_flights"),
        F.col("n_on_time").alias("on_time_flights"),
        round_half_away(pct("n_on_time", "n_rows"), 1).alias("on_time_pct"),
    )
    return rank_desc(scored, "on_time_pct").orderBy("rank", "carrier_code")


def _cause_rows(df: DataFrame, keys: list[str], column_of) -> DataFrame:
    """Unpivot one column per cause into (keys..., cause, value) rows."""
    stack = ", ".join(f"'{label}', `{column_of(short)}`" for label, _, short in CAUSES)
    return df.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(CAUSES)}, {stack}) AS (cause, value)")


def cause_mix(causes_mart: DataFrame) -> DataFrame:
    """Minutes and share of each of the five causes over all delayed flights.

    One global aggregate gives the five totals; the row is then unpivoted
    into five rows, each carrying its share of the five-cause sum.
    """
    totals = causes_mart.agg(*[F.sum(f"{short}_delay_min").alias(short) for _, _, short in CAUSES])
    five = F.aggregate(F.array(*[F.col(short) for _, _, short in CAUSES]), F.lit(None).cast("double"),
                       lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x))
    totals = totals.withColumn("_all", five)
    long = _cause_rows(totals, ["_all"], lambda short: short)
    return long.select(
        "cause", F.col("value").alias("minutes"),
        round_half_away(pct("value", "_all"), 1).alias("share_pct"),
    )


def carrier_scorecard(airline: DataFrame) -> DataFrame:
    """Each carrier's rows of its latest month, with the month-over-month change."""
    latest = F.max("flight_month").over(Window.partitionBy("carrier_code"))
    return (airline.withColumn("_latest", latest)
            .where(F.col("flight_month").eqNullSafe(F.col("_latest")))
            .select("flight_month", "carrier_code", "carrier_name", "carrier_group", "total_flights",
                    "on_time_pct", "cancellation_pct", "avg_delay_min_delayed", "on_time_pct_mom_change"))


def carrier_cause_minutes(airline: DataFrame) -> DataFrame:
    """Delay minutes by carrier and cause over the whole history (all flights)."""
    long = _cause_rows(airline, ["carrier_code"], lambda short: f"total_{short}_delay_min")
    return long.groupBy("carrier_code", "cause").agg(F.sum("value").alias("minutes"))


def airport_map_points(airport: DataFrame) -> DataFrame:
    """Whole-history delay rate of each origin airport with known coordinates."""
    keys = ["origin_airport_code", "origin_airport_name", "origin_lat", "origin_lon"]
    m = (airport.where(F.col("origin_lat").isNotNull() & F.col("origin_lon").isNotNull())
         .groupBy(*keys)
         .agg(F.sum("total_departures").alias("total_departures"),
              F.sum("delayed_departures").alias("delayed_departures")))
    return m.withColumn("delay_rate_pct",
                        round_half_away(pct("delayed_departures", "total_departures"), 1))


def worst_airports(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k origin airports with the highest mean delay of delayed departures.

    Planned as a take-ordered: each task keeps its own top k, so only k rows
    per task reach the final merge.
    """
    m = measures_by(enriched, ["origin_airport_code"])
    per_airport = m.where((F.col("n_delayed") > 0) & F.col("origin_airport_code").isNotNull()).select(
        "origin_airport_code", F.col("n_delayed").alias("delayed_departures"), mean_delay().alias("_mean"))
    top = per_airport.orderBy(F.col("_mean").desc(), F.col("origin_airport_code").asc()).limit(k)
    # At most k rows remain, so ordering them in one task is bounded by k.
    w = Window.orderBy(F.col("_mean").desc(), F.col("origin_airport_code").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "origin_airport_code", "delayed_departures",
        round_half_away(F.col("_mean"), 1).alias("avg_delay_min"),
    )


def airport_summary(enriched: DataFrame) -> DataFrame:
    """Whole-history figures per origin airport with its dominant cause."""
    keys = ["origin_airport_code", "origin_airport_name", "origin_city", "origin_state"]
    m = measures_by(enriched, keys)
    return m.select(
        *keys,
        F.col("n_rows").alias("total_departures"),
        F.col("n_delayed").alias("delayed_departures"),
        round_half_away(pct("n_delayed", "n_rows"), 1).alias("delay_rate_pct"),
        round_half_away(mean_delay(), 1).alias("avg_delay_min"),
        dominant_cause("all_late_aircraft", "all_carrier", "all_weather", "all_nas")
        .alias("dominant_delay_cause"),
    )


def state_slicer(airport: DataFrame, states: list[str]) -> DataFrame:
    """Airport mart rows whose origin state is one of ``states`` (exact match)."""
    return airport.where(F.col("origin_state").isin(list(states))).select(*AIRPORT_COLUMNS)


def carrier_slicer(airline: DataFrame, carriers: list[str]) -> DataFrame:
    """Carrier mart rows whose carrier code is one of ``carriers`` (exact match)."""
    return airline.where(F.col("carrier_code").isin(list(carriers)))


def rows_per_month(raw: DataFrame) -> DataFrame:
    """Rows loaded per load period (year, month), repeats included."""
    return raw.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def load_kpis(raw: DataFrame, enriched: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Data-quality headline: periods loaded, raw rows, on-time rate, last success.

    Three single-row aggregates over different tables, stacked and folded
    into one row.
    """
    loads = raw.agg(F.count_distinct(F.struct("year", "month")).alias("months_loaded"),
                    F.count(F.lit(1)).alias("total_rows"))
    rate = measures_by(enriched, []).select(
        round_half_away(pct("n_on_time", "n_rows"), 1).alias("on_time_pct"))
    last = dag_runs.agg(F.max(F.when(F.col("state") == "success", F.col("end_date"))).alias("last_updated"))
    stacked = loads.unionByName(rate, allowMissingColumns=True).unionByName(last, allowMissingColumns=True)
    return stacked.agg(
        F.max("months_loaded").alias("months_loaded"),
        F.max("total_rows").alias("total_rows"),
        F.max("on_time_pct").alias("on_time_pct"),
        F.max("last_updated").alias("last_updated"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per flight month: rows by how many load periods after (or before) their
    own month they arrived.  0 is the month's own load; late re-reports and
    late deliveries show as 1, 2, ...; rows without a date form one row with a
    NULL month and lag."""
    flight_month = F.trunc("FlightDate", "month")
    load_month = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    lag = (F.year(load_month) * 12 + F.month(load_month)) - (F.year(flight_month) * 12 + F.month(flight_month))
    return (raw.groupBy(flight_month.alias("flight_month"), lag.cast("int").alias("periods_late"))
            .agg(F.count(F.lit(1)).alias("rows")))
