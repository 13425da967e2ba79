"""Tables stored for readers outside the pipeline: the report pages and the load audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import lookup as lk
from tarmac.operators import marts as mt
from tarmac.operators.periods import load_history
from tarmac.plans import dashboard as db
from tarmac.plans.refresh import staged_for_marts, unpack_delivery
from tarmac.plans.warehouse import Warehouse

PAGES = {
    "Executive Summary": ["executive_kpis", "on_time_trend", "carrier_ranking", "cause_mix"],
    "Airline Performance": ["carrier_scorecard", "carrier_cause_minutes"],
    "Airport Delays": ["airport_map_points", "worst_airports", "airport_summary"],
    "Data Quality Log": ["load_kpis", "rows_per_month", "load_history"],
}


def dashboard_publish(wh: Warehouse, carriers: DataFrame, airports: DataFrame, dag_runs: DataFrame,
                      task_runs: DataFrame) -> DataFrame:
    """Replace the tables behind all report pages at once; one row per dataset with its number of rows.

    Flights are deduplicated and aggregated once, into a stored cube from
    which every dataset but the load figures is rolled up, so all pages show
    the same state.
    """
    raw = wh.raw()
    cube = wh.materialize(mt.flight_cube(lk.enriched_flights(staged_for_marts(wh, raw), carriers, airports)), "flight-cube")
    marts = mt.marts_from_cube(cube)
    airline, airport = marts["airline_performance"], marts["airport_delays"]
    wh.replace_tables({
        "executive_kpis": db.executive_kpis(cube),
        "on_time_trend": db.on_time_trend(airline),
        "carrier_ranking": db.carrier_ranking(cube),
        "cause_mix": db.cause_mix(marts["delay_causes"]),
        "carrier_scorecard": db.carrier_scorecard(airline),
        "carrier_cause_minutes": db.carrier_cause_minutes(airline),
        "airport_map_points": db.airport_map_points(airport),
        "worst_airports": db.worst_airports(cube),
        "airport_summary": db.airport_summary(cube),
        "load_kpis": db.load_kpis(raw, cube, dag_runs),
        "rows_per_month": db.rows_per_month(raw),
        "load_history": load_history(dag_runs, task_runs),
    })
    counts = [(page, name, wh.rows(name)) for page, names in PAGES.items() for name in names]
    return wh.spark.createDataFrame(counts, "page string, dataset string, rows bigint")


def load_audit(wh: Warehouse, archives: DataFrame, dag_runs: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Compare, per load period, the files delivered, the rows logged as loaded and the rows of the raw table.

    ``rows_missing`` is negative where the table holds more than was logged.
    A period loaded more than once counts as ``reloaded``, since loads append.
    The audit is stored as table ``load_audit``.
    """
    delivered = unpack_delivery(wh, archives).report.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", "month", F.lit(1).alias("files_delivered"), (F.col("status") == "loaded").cast("int").alias("files_usable"))
    logged = load_history(dag_runs, task_runs).where(F.col("valid") & F.col("rows_loaded").isNotNull()).select(
        "year", "month", F.lit(1).alias("loads_logged"), F.col("rows_loaded").alias("rows_logged"))
    held = db.rows_per_month(wh.raw()).withColumnRenamed("rows", "raw_rows")
    places = delivered.unionByName(logged, allowMissingColumns=True).unionByName(held, allowMissingColumns=True)
    names = ["files_delivered", "files_usable", "loads_logged", "rows_logged", "raw_rows"]
    audit = places.groupBy("year", "month").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).withColumns({
        "rows_missing": F.col("rows_logged") - F.col("raw_rows"), "reloaded": F.col("loads_logged") > 1})
    wh.replace_table("load_audit", audit)
    return wh.table("load_audit")
