"""Aircraft days: the legs each tail number flies, and the delays they hand on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schemas import CAUSES

AIRCRAFT_DAY = ["tail_number", "flight_date"]
LEG_ORDER = ["scheduled_dep_time", "carrier_code", "flight_number", "origin_airport_code", "dest_airport_code"]
ROTATION_COLUMNS = [
    "tail_number", "flight_date", "leg_number", "carrier_code", "flight_number", "origin_airport_code",
    "dest_airport_code", "scheduled_dep_time", "dep_delay_min", "arr_delay_min", "late_aircraft_delay_min",
    "previous_dest", "previous_arr_delay_min", "connected", "swap_suspected",
]


def linked_legs(staged: DataFrame) -> DataFrame:
    """Flown legs numbered within their aircraft's day, each with the leg before it.

    ``connected`` says that the aircraft was last seen where the leg starts.
    ``swap_suspected`` marks a leg that blames a late aircraft although the
    leg before ended elsewhere or on time.  All columns of the leg before,
    and these two, are NULL on a day's first leg.
    """
    flown = staged.where(~F.col("is_cancelled") & F.col("flight_date").isNotNull() & (F.col("tail_number") != ""))
    day = Window.partitionBy(*AIRCRAFT_DAY).orderBy(*[F.col(c).asc_nulls_last() for c in LEG_ORDER])
    legs = flown.withColumns({
        "leg_number": F.row_number().over(day),
        "previous_dest": F.lag("dest_airport_code").over(day),
        "previous_arr_delay_min": F.lag("arr_delay_min").over(day),
    })
    later = F.col("leg_number") > 1
    connected = F.coalesce(F.col("previous_dest") == F.col("origin_airport_code"), F.lit(False))
    inherited = F.coalesce(F.col("late_aircraft_delay_min") > 0, F.lit(False))
    late_before = F.coalesce(F.col("previous_arr_delay_min") > 0, F.lit(False))
    return legs.withColumns({
        "connected": F.when(later, connected),
        "swap_suspected": F.when(later, inherited & ~(connected & late_before)),
        "inherits": later & inherited & connected & late_before,
    })


def tail_rotations(staged: DataFrame) -> DataFrame:
    """One row per flown leg: its place in the aircraft's day and whether it follows from the leg before."""
    return linked_legs(staged).select(*ROTATION_COLUMNS)


def largest_cause(labels_and_columns) -> Column:
    """Label of the largest positive value; ties go to the earlier one, and NULL counts as 0."""
    ranked = [F.struct(F.coalesce(F.col(column), F.lit(0.0)).alias("minutes"), F.lit(-place).alias("place"),
                       F.lit(label).alias("label")) for place, (label, column) in enumerate(labels_and_columns)]
    top = F.array_max(F.array(*ranked))
    return F.when(top["minutes"] > 0, top["label"])


def delay_propagation(staged: DataFrame) -> DataFrame:
    """One row per chain of legs that hand a delay on, with the leg and cause that started it.

    A chain is a leg that inherits no delay and the legs after it that do.
    Numbering the legs and collecting the chains use the same partitioning by
    aircraft and day, so they add one shuffle to that of staging.
    """
    late_first = sorted(((label, column) for label, column, _ in CAUSES), key=lambda c: c[0] != "Late aircraft")
    so_far = Window.partitionBy(*AIRCRAFT_DAY).orderBy("leg_number").rowsBetween(Window.unboundedPreceding, 0)
    root = F.struct("leg_number", "carrier_code", "flight_number", "origin_airport_code", "arr_delay_min",
                    largest_cause(late_first).alias("cause"))
    chains = (linked_legs(staged)
              .withColumn("root_leg", F.max(F.when(~F.col("inherits"), F.col("leg_number"))).over(so_far))
              .groupBy(*AIRCRAFT_DAY, "root_leg")
              .agg(F.max(F.when(~F.col("inherits"), root)).alias("root"),
                   F.count_if("inherits").alias("affected_legs"),
                   F.sum(F.when(F.col("inherits"), F.col("late_aircraft_delay_min"))).alias("passed_on_min")))
    return chains.where(F.col("affected_legs") > 0).select(
        *AIRCRAFT_DAY, "root_leg", "root.carrier_code", "root.flight_number", "root.origin_airport_code",
        F.col("root.arr_delay_min").alias("root_arr_delay_min"), F.col("root.cause").alias("root_cause"),
        "affected_legs", "passed_on_min")
