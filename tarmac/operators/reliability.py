"""How reliably routes and carriers fly, beyond the monthly marts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import delayed_flag, month_trunc, pct, round_half_away
from tarmac.operators import staging as st
from tarmac.operators.lookup import carrier_names, lookup
from tarmac.schemas import AIRLINE_KEYS, DEDUP_TIEBREAK, FLIGHT_IDENTITY, TYPED_COLUMNS

CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "National Air System", "D": "Security"}


def route_performance(staged: DataFrame) -> DataFrame:
    """Volume, cancellations and arrival delays of each directed route.

    The median and the 90th percentile are exact values that occur.  They are
    taken from counts per distinct delay, which are combined before the
    shuffle, so a busy route stays small.
    """
    delay = F.when(~F.col("is_cancelled"), F.col("arr_delay_min"))
    flights = staged.select("origin_airport_code", "dest_airport_code", "is_cancelled", delay.alias("delay"))
    return flights.groupBy("origin_airport_code", "dest_airport_code").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if("is_cancelled").alias("cancelled_flights"),
        round_half_away(F.avg("delay"), 1).alias("avg_arr_delay_min"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_arr_delay_min"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay)").alias("p90_arr_delay_min"))


def cancellation_reasons(staged: DataFrame) -> DataFrame:
    """Cancelled flights per month, carrier and reason, with each reason's share; unknown codes have a NULL reason."""
    reason = F.lit(None).cast("string")
    for code, name in CANCELLATION_REASONS.items():
        reason = F.when(F.col("cancellation_code") == code, F.lit(name)).otherwise(reason)
    counted = staged.where("is_cancelled").groupBy(
        month_trunc("flight_date").alias("flight_month"), "carrier_code", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("cancelled_flights"))
    total = F.sum("cancelled_flights").over(Window.partitionBy("flight_month", "carrier_code"))
    return counted.withColumn("_total", total).select(
        "flight_month", "carrier_code", "reason", "cancelled_flights",
        round_half_away(pct("cancelled_flights", "_total"), 1).alias("share_pct"))


def survivors_then_and_now(raw: DataFrame) -> DataFrame:
    """Per flight identity, the report that staging keeps and the one it kept when the flight's month was first loaded.

    Both are structs, ``now`` and ``then``, with the columns that order the
    reports and the flags ``is_cancelled`` and ``is_delayed``; ``then`` is null
    for a flight first reported later.  Both come from one aggregate.  For a
    very hot identity it begins before the shuffle, which then gets one row per task.
    """
    flown = F.year("FlightDate") * 12 + F.month("FlightDate")
    in_time = F.coalesce(F.col("year") * 12 + F.col("month") <= flown, F.lit(False))
    typed = st.exclude_diverted(raw).select(*st.typed_columns(), in_time.alias("in_time"))
    others = [c for c in DEDUP_TIEBREAK if c in TYPED_COLUMNS]
    # Nulls come last in staging's order, but first in a struct's.
    ordered = [x for c in others for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    report = F.struct(*ordered, delayed_flag("dep_delay_min").alias("is_delayed"))
    return st.per_identity(typed, lambda rows: rows.groupBy(*FLIGHT_IDENTITY).agg(
        F.min(report).alias("now"), F.min(F.when(F.col("in_time"), report)).alias("then")))


def mart_restatements(raw: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier months whose flight counts differ from those first published.

    Flights count as in the carrier mart: once for each row that the
    dimensions have for their airports.
    """
    flights = survivors_then_and_now(raw).where("flight_date is not null")
    for airport in ("origin_airport_code", "dest_airport_code"):
        flights = lookup(flights, airports, airport, "airport_code", {})

    def counts(at: str) -> list[Column]:
        cancelled, delayed = F.col(f"{at}.is_cancelled"), F.col(f"{at}.is_delayed")
        return [F.count(at).alias(f"{at}_total"), F.count_if(cancelled).alias(f"{at}_cancelled"), F.count_if(delayed).alias(f"{at}_delayed"),
                F.count_if(~cancelled & ~delayed).alias(f"{at}_on_time")]

    figures = flights.groupBy(month_trunc("flight_date").alias("flight_month"), "carrier_code").agg(*counts("then"), *counts("now"))
    names = [c for c in figures.columns if c.startswith(("then_", "now_"))]
    figures = carrier_names(figures, carriers).groupBy(*AIRLINE_KEYS).agg(*[F.sum(c).alias(c) for c in names])
    changed = reduce(or_, [F.col(f"then_{c}") != F.col(f"now_{c}") for c in ("total", "cancelled", "delayed", "on_time")])
    on_time = {at: F.when(F.col(f"{at}_total") > 0, round_half_away(pct(f"{at}_on_time", f"{at}_total"), 1)) for at in ("then", "now")}
    return figures.where(changed).select(
        *AIRLINE_KEYS, F.col("then_total").alias("published_flights"), F.col("now_total").alias("current_flights"),
        on_time["then"].alias("published_on_time_pct"), on_time["now"].alias("current_on_time_pct"),
        round_half_away(on_time["now"] - on_time["then"], 1).alias("on_time_pct_change"))
