"""Named queries: each reads a table folder and returns one DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
pipeline's tables as ``<name>.parquet`` (ontime_rows, carriers, airports,
month_archives, dag_runs, task_runs).  Queries that store tables write them in
a new folder under the shared folder when called; the result itself is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as fn
from tarmac.operators import lookup as lk
from tarmac.operators import marts as mt
from tarmac.operators import quality as qc
from tarmac.operators import reliability as rl
from tarmac.operators import risk
from tarmac.operators import rotations as ro
from tarmac.operators import staging as st
from tarmac.operators.sequence import number_rows
from tarmac.plans import dashboard as db
from tarmac.plans import publish as pb
from tarmac.plans import refresh as rf
from tarmac.plans.warehouse import Warehouse
from tarmac.schemas import AIRPORT_KEYS, CAUSES, FLIGHT_IDENTITY, MIN_RECORDS_PER_FILE, REQUIRED_COLUMNS
from tarmac.session import new_run_dir
from tarmac.sources.tables import read_airports, read_carriers, read_raw, read_table, table_path
from tarmac.streaming.landing import delivered_files, ingested_records, start_landing_stream


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.staged_flights(read_raw(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.enriched_flights(_staged(spark, tables_dir), read_carriers(spark, tables_dir),
                               read_airports(spark, tables_dir))


def staged_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, typed, flagged and deduplicated flights (29 columns)."""
    return _staged(spark, tables_dir)


def enriched_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights with carrier and both airport roles attached (37 columns)."""
    return _enriched(spark, tables_dir)


def airline_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly carrier scorecard as stored, newest month and best on-time rate first."""
    mart = mt.airline_performance(_enriched(spark, tables_dir))
    return mt.sort_airlines(rf.mart_table_write(_scratch(spark, "carrier-mart"), "airline_performance", mart))


def airport_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly origin-airport delays as stored, newest month and worst delay rate first."""
    mart = mt.airport_delays(_enriched(spark, tables_dir))
    return mt.sort_airports(rf.mart_table_write(_scratch(spark, "airport-mart"), "airport_delays", mart))


def delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delay-cause minutes and shares as stored, oldest month first."""
    mart = mt.delay_causes(_enriched(spark, tables_dir))
    return mt.sort_causes(rf.mart_table_write(_scratch(spark, "causes-mart"), "delay_causes", mart))


# ---------------------------------------------------------------------------
# Raw columns and the scalar rules applied to them
# ---------------------------------------------------------------------------

def raw_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw flight row, all 30 columns, unchanged."""
    return read_raw(spark, tables_dir)


def exclude_diverted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that were not diverted (Diverted 0 or NULL), unchanged."""
    return st.exclude_diverted(read_raw(spark, tables_dir))


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows renamed, trimmed and typed (27 columns), before any filter."""
    return st.typed_projection(read_raw(spark, tables_dir))


def star_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw column plus the flight month."""
    return read_raw(spark, tables_dir).withColumn("flight_month", fn.month_trunc("FlightDate"))


def period_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load period with its zero-padded lake folder."""
    periods = read_raw(spark, tables_dir).select("year", "month").distinct()
    return periods.withColumn("partition_path", fn.partition_path("year", "month"))


def _distinct_values(raw: DataFrame, columns: list[str], name: str) -> DataFrame:
    stack = ", ".join(f"`{c}`" for c in columns)
    return raw.selectExpr(f"stack({len(columns)}, {stack}) AS {name}").distinct()


def cast_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw flight date as a calendar date."""
    values = read_raw(spark, tables_dir).select(F.col("FlightDate").alias("raw_date")).distinct()
    return values.select("raw_date", F.col("raw_date").cast("date").alias("flight_date"))


def cast_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reporting flight number and its decimal text."""
    values = read_raw(spark, tables_dir).select(
        F.col("Flight_Number_Reporting_Airline").alias("raw_number")).distinct()
    return values.select("raw_number", fn.number_text("raw_number").alias("flight_number"))


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct HHMM clock value carried as a whole number."""
    values = _distinct_values(read_raw(spark, tables_dir),
                              ["CRSDepTime", "DepTime", "CRSArrTime", "ArrTime"], "raw_value")
    return values.select("raw_value", fn.hhmm_whole("raw_value").alias("hhmm"))


MEASURE_COLUMNS = ["DepDelay", "DepDelayMinutes", "ArrDelay", "ArrDelayMinutes", "CarrierDelay",
                   "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay", "AirTime", "Distance"]


def cast_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct delay, time or distance measure as a double (sign kept)."""
    values = _distinct_values(read_raw(spark, tables_dir), MEASURE_COLUMNS, "raw_value")
    return values.select("raw_value", F.col("raw_value").cast("double").alias("measure"))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw carrier code and its white-space-trimmed form."""
    values = read_raw(spark, tables_dir).select(F.col("Reporting_Airline").alias("raw_value")).distinct()
    return values.select("raw_value", fn.trim_ws("raw_value").alias("trimmed"))


def null_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw cancellation code, trimmed, empty as NULL."""
    values = read_raw(spark, tables_dir).select(F.col("CancellationCode").alias("raw_value")).distinct()
    return values.select("raw_value", fn.null_if_empty(fn.trim_ws("raw_value")).alias("cancellation_code"))


def month_trunc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct flight date and the first day of its month."""
    values = read_raw(spark, tables_dir).select(F.col("FlightDate").alias("flight_date")).distinct()
    return values.select("flight_date", fn.month_trunc("flight_date").alias("flight_month"))


def round_half_away(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct arrival delay over 8, rounded to 0, 1 and 2 decimals."""
    values = (read_raw(spark, tables_dir).where(F.col("ArrDelay").isNotNull())
              .select(F.col("ArrDelay").alias("arr_delay")).distinct())
    x = F.col("arr_delay") / F.lit(8.0)
    return values.select("arr_delay", x.alias("x"),
                         fn.round_half_away(x, 0).alias("r0"),
                         fn.round_half_away(x, 1).alias("r1"),
                         fn.round_half_away(x, 2).alias("r2"))


def arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed in miles per hour for each distinct (distance, air time)."""
    values = read_raw(spark, tables_dir).select(
        F.col("Distance").alias("distance"), F.col("AirTime").alias("air_time")).distinct()
    mph = F.when(F.col("air_time") != F.lit(0.0), F.col("distance") / F.col("air_time") * F.lit(60.0))
    return values.withColumn("mph", mph)


def conditional_logic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (Cancelled, Diverted): kept by staging, and counted cancelled."""
    values = read_raw(spark, tables_dir).select(
        F.col("Cancelled").alias("cancelled"), F.col("Diverted").alias("diverted")).distinct()
    return values.select("cancelled", "diverted",
                         fn.kept_not_diverted("diverted").alias("kept"),
                         fn.cancelled_flag("cancelled").alias("is_cancelled"))


def cancelled_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw Cancelled value and whether it counts as cancelled."""
    values = read_raw(spark, tables_dir).select(F.col("Cancelled").alias("cancelled")).distinct()
    return values.withColumn("is_cancelled", fn.cancelled_flag("cancelled"))


def delayed_flag(spark: SparkSession, tables_dir: str, threshold: float = 15) -> DataFrame:
    """Each distinct departure delay and whether it is above the threshold."""
    values = read_raw(spark, tables_dir).select(F.col("DepDelay").alias("dep_delay")).distinct()
    return values.withColumn("is_delayed", fn.delayed_flag("dep_delay", threshold))


def delay_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct departure delay and its delay band."""
    values = read_raw(spark, tables_dir).select(F.col("DepDelay").alias("dep_delay")).distinct()
    return values.withColumn("delay_category", fn.delay_category("dep_delay"))


# ---------------------------------------------------------------------------
# Staged-flight building blocks
# ---------------------------------------------------------------------------

def delayed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights counted as delayed (filtered after deduplication)."""
    return _staged(spark, tables_dir).where(F.col("is_delayed"))


def dedup_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight identities reported more than once: copies, versions, conflicts."""
    return st.duplicate_profile(read_raw(spark, tables_dir))


def corrected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of flights reported in more than one version, and which one staging keeps."""
    return st.corrected_reports(read_raw(spark, tables_dir))


def dedup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight month: raw rows, diverted rows, staged rows, duplicates removed."""
    raw = read_raw(spark, tables_dir)
    return st.dedup_summary(raw, st.staged_flights(raw))


def carrier_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights with carrier name and group (unknown carriers kept)."""
    return lk.carrier_lookup(_staged(spark, tables_dir), read_carriers(spark, tables_dir))


def origin_airport_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights with origin airport name and coordinates."""
    return lk.origin_airport_lookup(_staged(spark, tables_dir), read_airports(spark, tables_dir))


def dest_airport_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights with destination airport name and coordinates."""
    return lk.dest_airport_lookup(_staged(spark, tables_dir), read_airports(spark, tables_dir))


def monthly_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-month groups of enriched flights with their sizes."""
    enriched = mt.with_flight_month(_enriched(spark, tables_dir))
    return enriched.groupBy(*AIRPORT_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def flight_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights per flight month, cancelled included."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["flight_month"])
    return m.select("flight_month", F.col("n_rows").alias("flights"))


def conditional_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and carrier: all, cancelled, delayed, on-time and both."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["flight_month", "carrier_code"])
    return m.select("flight_month", "carrier_code",
                    F.col("n_rows").alias("total"), F.col("n_cancelled").alias("cancelled"),
                    F.col("n_delayed").alias("delayed"), F.col("n_on_time").alias("on_time"),
                    F.col("n_both").alias("both"))


def rate_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and carrier: on-time, cancellation and delay rates in percent."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["flight_month", "carrier_code"])
    return m.select("flight_month", "carrier_code",
                    fn.round_half_away(fn.pct("n_on_time", "n_rows"), 1).alias("on_time_pct"),
                    fn.round_half_away(fn.pct("n_cancelled", "n_rows"), 2).alias("cancellation_pct"),
                    fn.round_half_away(fn.pct("n_delayed", "n_rows"), 1).alias("delay_rate_pct"))


def conditional_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and origin: delayed departures and their mean delay."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["flight_month", "origin_airport_code"])
    return m.select("flight_month", "origin_airport_code", F.col("n_delayed").alias("delayed"),
                    fn.round_half_away(mt.mean_delay(), 1).alias("avg_delay_min"))


def cause_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and carrier: minutes of each cause over all flights."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["flight_month", "carrier_code"])
    return m.select("flight_month", "carrier_code",
                    *[fn.round_half_away(F.col(f"all_{short}"), 0).alias(f"total_{short}_delay_min")
                      for _, _, short in CAUSES])


def dominant_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and origin: the dominant delay cause under the strict NULL rule."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["flight_month", "origin_airport_code"])
    return m.select("flight_month", "origin_airport_code",
                    fn.dominant_cause("all_late_aircraft", "all_carrier", "all_weather", "all_nas")
                    .alias("dominant_delay_cause"))


def greatest_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport: the largest of four cause sums, NULL if any is NULL."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["origin_airport_code"])
    return m.select("origin_airport_code",
                    fn.greatest_strict("all_late_aircraft", "all_carrier", "all_weather", "all_nas")
                    .alias("greatest_sum"))


def total_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: delayed-flight minutes as the sum of five rounded cause totals."""
    causes = mt.delay_causes(_staged(spark, tables_dir))
    return causes.select("flight_month", "total_delay_min")


def cause_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: share of four causes in the five-cause delayed-flight total."""
    causes = mt.delay_causes(_staged(spark, tables_dir))
    return causes.select("flight_month", "late_aircraft_pct", "carrier_pct", "weather_pct", "nas_pct")


def mom_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month: on-time rate and its change from the previous month present."""
    m = mt.flight_cube(_staged(spark, tables_dir), ["flight_month", "carrier_code"])
    scored = m.select("flight_month", "carrier_code",
                      fn.round_half_away(fn.pct("n_on_time", "n_rows"), 1).alias("on_time_pct"))
    return mt.with_mom_change(scored)


# ---------------------------------------------------------------------------
# Ordered marts
# ---------------------------------------------------------------------------

def sort_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier mart with its presentation position (newest month, best rate first)."""
    mart = mt.airline_performance(_enriched(spark, tables_dir))
    return number_rows(mart, [("flight_month", True, True)],
                       [F.col("on_time_pct").desc_nulls_last()]).orderBy("position")


def sort_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport mart with its presentation position (newest month, worst rate first)."""
    mart = mt.airport_delays(_enriched(spark, tables_dir))
    return number_rows(mart, [("flight_month", True, True)],
                       [F.col("delay_rate_pct").desc_nulls_last()]).orderBy("position")


def sort_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Causes mart with its position (oldest month first)."""
    mart = mt.delay_causes(_enriched(spark, tables_dir))
    return number_rows(mart, [("flight_month", False, False)], []).orderBy("position")


# ---------------------------------------------------------------------------
# Dashboard tables
# ---------------------------------------------------------------------------

def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over the whole history."""
    return db.executive_kpis(_enriched(spark, tables_dir))


def on_time_trend(spark: SparkSession, tables_dir: str, carriers: list[str] | None = None) -> DataFrame:
    """Monthly on-time rate per carrier (optionally some carriers only)."""
    return db.on_time_trend(mt.airline_performance(_enriched(spark, tables_dir)), carriers)


def carrier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked by whole-history on-time rate."""
    return db.carrier_ranking(_enriched(spark, tables_dir))


def cause_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and share of each delay cause over all delayed flights."""
    return db.cause_mix(mt.delay_causes(_enriched(spark, tables_dir)))


def carrier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's latest month with its change."""
    return db.carrier_scorecard(mt.airline_performance(_enriched(spark, tables_dir)))


def carrier_cause_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes by carrier and cause, whole history."""
    return db.carrier_cause_minutes(mt.airline_performance(_enriched(spark, tables_dir)))


def airport_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rate of each origin airport with known coordinates."""
    return db.airport_map_points(mt.airport_delays(_enriched(spark, tables_dir)))


def worst_airports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k origin airports by mean delay of delayed departures."""
    return db.worst_airports(_enriched(spark, tables_dir), k)


def airport_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history figures per origin airport with its dominant cause."""
    return db.airport_summary(_enriched(spark, tables_dir))


def slicers(spark: SparkSession, tables_dir: str, states: list[str] | None = None) -> DataFrame:
    """Airport mart restricted to chosen states.

    Without an explicit choice, the slicer selects every state that appears
    in the airport dimension - the states a user can pick from the list.
    """
    airport = mt.airport_delays(_enriched(spark, tables_dir))
    if states is None:
        chosen = read_airports(spark, tables_dir).where(F.col("state").isNotNull()).select("state").distinct()
        return airport.join(lk.size_checked_broadcast(chosen),
                            airport["origin_state"] == chosen["state"], "left_semi")
    return db.state_slicer(airport, states)


def carrier_slicer(spark: SparkSession, tables_dir: str, carriers: list[str] | None = None) -> DataFrame:
    """Carrier mart restricted to chosen carriers (exact codes).

    Without an explicit choice, the slicer selects every carrier of the
    carrier dimension - the carriers a user can pick from the list.
    """
    airline = mt.airline_performance(_enriched(spark, tables_dir))
    if carriers is None:
        chosen = read_carriers(spark, tables_dir).select("carrier_code").distinct()
        return airline.join(lk.size_checked_broadcast(chosen),
                            airline["carrier_code"] == chosen["carrier_code"], "left_semi")
    return db.carrier_slicer(airline, carriers)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per flight month by how many load periods late they arrived."""
    return db.late_arrivals(read_raw(spark, tables_dir))


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, cancellations, typical and bad-day arrival delay of each directed route."""
    return rl.route_performance(rf.staged_for_marts(_scratch(spark, "routes"), read_raw(spark, tables_dir)))


def cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per month, carrier and decoded reason."""
    return rl.cancellation_reasons(_staged(spark, tables_dir))


def mart_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier months whose figures late and corrected reports have changed since they were first published."""
    return rl.mart_restatements(read_raw(spark, tables_dir), read_carriers(spark, tables_dir), read_airports(spark, tables_dir))


def tail_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legs of each aircraft's day in order, with suspected aircraft swaps."""
    return ro.tail_rotations(st.staged_flights(read_table(spark, tables_dir, "rotation_rows")))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of late-aircraft delays, traced back to the leg and cause that started them."""
    return ro.delay_propagation(st.staged_flights(read_table(spark, tables_dir, "rotation_rows")))


def delay_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each flight of the latest twelve months is to leave late, learned from all earlier ones."""
    wh = _scratch(spark, "risk")
    flights = rf.staged_for_marts(wh, read_raw(spark, tables_dir)).select(*FLIGHT_IDENTITY, "is_cancelled", "is_delayed")
    return risk.delay_risk(wh.materialize(flights, "flights"))


def load_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods loaded, raw rows, on-time rate and time of the last successful refresh."""
    return db.load_kpis(read_raw(spark, tables_dir), _enriched(spark, tables_dir),
                        read_table(spark, tables_dir, "dag_runs"))


def rows_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per load period."""
    return db.rows_per_month(read_raw(spark, tables_dir))


# ---------------------------------------------------------------------------
# Data-quality checks
# ---------------------------------------------------------------------------

def _mart_relations(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Staged and enriched flights and the three marts, for checks that read
    several of them: the deduplicated flights and the cube are each computed
    once and read back, instead of once per relation.  Of the flights, only the
    columns that the checks and marts read are stored."""
    wh = _scratch(spark, "checks")
    staged = wh.materialize(_staged(spark, tables_dir).select(*qc.CHECKED_FLIGHT_COLUMNS), "staged")
    enriched = lk.enriched_flights(staged, read_carriers(spark, tables_dir), read_airports(spark, tables_dir))
    cube = wh.materialize(mt.flight_cube(enriched), "flight-cube")
    out = mt.marts_from_cube(cube)
    out["staged_flights"] = staged
    out["enriched_flights"] = enriched
    return out


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the eight declared not-null columns."""
    return qc.check_not_null(_mart_relations(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated causes-mart months and repeated dimension keys."""
    causes = mt.delay_causes(_enriched(spark, tables_dir))
    return qc.check_unique(causes, read_carriers(spark, tables_dir), read_airports(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the accepted category, code, group and cause lists."""
    rel = _mart_relations(spark, tables_dir)
    return qc.check_accepted_values(rel["staged_flights"], read_carriers(spark, tables_dir),
                                    rel["airport_delays"])


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier and airport codes of staged flights missing from the dimensions."""
    return qc.unmatched_codes(_staged(spark, tables_dir), read_carriers(spark, tables_dir),
                              read_airports(spark, tables_dir))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: staged, enriched, carrier-mart and airport-mart totals agree."""
    rel = _mart_relations(spark, tables_dir)
    return qc.mart_reconciliation(rel["staged_flights"], rel["enriched_flights"],
                                  rel["airline_performance"], rel["airport_delays"])


# ---------------------------------------------------------------------------
# Delivered archives
# ---------------------------------------------------------------------------

def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "month_archives")


def _scratch(spark: SparkSession, label: str, tables_dir: str | None = None) -> Warehouse:
    """A fresh warehouse under the shared folder; with ``tables_dir``, its raw
    table starts from that folder's raw flights, read in place."""
    return Warehouse(spark, new_run_dir(spark, label), tables_dir and table_path(tables_dir, "ontime_rows"))


def csv_tolerant_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw records of every usable archive (path plus the 28 raw columns)."""
    d = rf.unpack_delivery(_scratch(spark, "csv-scan"), _archives(spark, tables_dir))
    return d.usable_records().select("path", *REQUIRED_COLUMNS)


def check_min_rows(spark: SparkSession, tables_dir: str, minimum: int = MIN_RECORDS_PER_FILE) -> DataFrame:
    """Per archive: data records of its CSV member and whether they reach the minimum."""
    d = rf.unpack_delivery(_scratch(spark, "rows-check"), _archives(spark, tables_dir), minimum)
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return d.report.select("path", records.alias("records"), (records >= F.lit(minimum)).alias("passed"))


# ---------------------------------------------------------------------------
# Jobs that write: each runs in a fresh warehouse under the shared folder
# ---------------------------------------------------------------------------

def landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every delivered archive, load the good ones, report each file's fate."""
    wh = _scratch(spark, "landing", tables_dir)
    return rf.landing_ingest(wh, _archives(spark, tables_dir))


def raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every usable archive to raw flights; rows loaded per archive."""
    wh = _scratch(spark, "append", tables_dir)
    return rf.raw_append(wh, _archives(spark, tables_dir))


def lake_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each period's newest usable delivery under its zero-padded lake folder."""
    return rf.lake_partitioned_write(_scratch(spark, "lake"), _archives(spark, tables_dir))


def raw_month_replace(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Replace one period's raw rows from a corrected archive; the raw table after.

    Without an explicit archive, the newest usable delivery is the corrected file.
    """
    wh = _scratch(spark, "replace", tables_dir)
    archives = _archives(spark, tables_dir)
    if path is None:
        d = rf.unpack_delivery(wh, archives)
        newest = (d.report.where(F.col("usable") & F.col("year").isNotNull())
                  .orderBy(F.col("modification_time").desc(), F.col("path").desc()).select("path").first())
        if newest is None:
            raise rf.ValidationError("no usable archive to replace a period from")
        path = newest["path"]
    return rf.raw_month_replace(wh, archives, path)


def landing_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the delivered archives as a stream, load the usable ones into raw flights and return their records."""
    wh = _scratch(spark, "stream", tables_dir)
    files = delivered_files(spark, table_path(tables_dir, "month_archives"))
    start_landing_stream(files, wh, f"{wh.root}/checkpoint").awaitTermination()
    return ingested_records(wh)


def rebuild_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and replace the three marts from the whole raw table."""
    wh = _scratch(spark, "rebuild", tables_dir)
    return rf.rebuild_marts(wh, read_carriers(spark, tables_dir), read_airports(spark, tables_dir))


def seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the carrier and airport dimension tables."""
    return rf.seed_load(_scratch(spark, "seeds"), read_carriers(spark, tables_dir),
                        read_airports(spark, tables_dir))


def mart_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the carrier mart as a table (twice: the second write replaces the first)."""
    wh = _scratch(spark, "mart-write")
    mart = wh.materialize(mt.airline_performance(_enriched(spark, tables_dir)), "airline-mart")
    rf.mart_table_write(wh, "airline_performance", mart)
    return rf.mart_table_write(wh, "airline_performance", mart)


def staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights read through the named view over the raw table."""
    return rf.staging_view(_scratch(spark, "staging-view", tables_dir))


def mart_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine declared checks after a rebuild, as logged before the verdict."""
    wh = _scratch(spark, "gate", tables_dir)
    return rf.rebuild_and_check(wh, read_carriers(spark, tables_dir), read_airports(spark, tables_dir))


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every period named by a delivered file in one job; one row per period."""
    wh = _scratch(spark, "backfill", tables_dir)
    return rf.backfill(wh, _archives(spark, tables_dir), read_carriers(spark, tables_dir),
                       read_airports(spark, tables_dir))


def mart_month_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the usable delivered archives into marts built over the raw table."""
    wh = _scratch(spark, "upsert", tables_dir)
    carriers, airports = read_carriers(spark, tables_dir), read_airports(spark, tables_dir)
    rf.rebuild_marts(wh, carriers, airports)
    return rf.mart_month_upsert(wh, _archives(spark, tables_dir), carriers, airports)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load period: files delivered, rows logged as loaded and rows held, where they disagree."""
    wh = _scratch(spark, "audit", tables_dir)
    return pb.load_audit(wh, _archives(spark, tables_dir), read_table(spark, tables_dir, "dag_runs"),
                         read_table(spark, tables_dir, "task_runs"))


def dashboard_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tables behind all four report pages together; rows per dataset."""
    wh = _scratch(spark, "dashboard", tables_dir)
    return pb.dashboard_publish(wh, read_carriers(spark, tables_dir), read_airports(spark, tables_dir),
                                read_table(spark, tables_dir, "dag_runs"), read_table(spark, tables_dir, "task_runs"))
