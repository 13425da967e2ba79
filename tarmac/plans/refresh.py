"""Load and rebuild jobs: landing, appending, replacing, refreshing, backfilling.

Every job validates its archives completely before it writes anything, reads
each archive once (the unpacked records are staged and reused), and reports
what it did as a small DataFrame.
"""

from __future__ import annotations

import datetime
import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import month_trunc, partition_path
from tarmac.operators import lookup as lk
from tarmac.operators import marts as mt
from tarmac.operators import quality as qc
from tarmac.operators import staging as st
from tarmac.operators.periods import archive_period, period_columns
from tarmac.plans.warehouse import LOAD_LOG_SCHEMA, Conflict, Warehouse, null_counts
from tarmac.schemas import (
    AIRLINE_COLUMNS,
    AIRPORTS_SCHEMA,
    CARRIERS_SCHEMA,
    MIN_RECORDS_PER_FILE,
    REQUIRED_COLUMNS,
)
from tarmac.sources import archives as ar

MART_NAMES = ["airline_performance", "airport_delays", "delay_causes"]


class ValidationError(RuntimeError):
    """Raised when delivered files fail validation; nothing has been written."""


@dataclass
class Delivery:
    """Delivered archives unpacked once: per-file verdicts and typed records."""

    report: DataFrame
    records: DataFrame

    def usable_records(self) -> DataFrame:
        return ar.records_of(self.records, self.report.where("usable"))

    def loaded_records(self) -> DataFrame:
        return ar.records_of(self.records, self.report.where(F.col("status") == "loaded"))


def unpack_delivery(wh: Warehouse, archives: DataFrame, minimum: int = MIN_RECORDS_PER_FILE) -> Delivery:
    """Unpack, type and judge every archive; the result is staged once."""
    unpacked = wh.materialize(ar.unpack_archives(archives), "unpacked")
    report = wh.materialize(ar.file_report(archives, unpacked, minimum), "file-report")
    records = ar.typed_records(unpacked)
    return Delivery(report, records)


# ---------------------------------------------------------------------------
# Landing and appending
# ---------------------------------------------------------------------------

def landing_ingest(wh: Warehouse, archives: DataFrame, minimum: int = MIN_RECORDS_PER_FILE) -> DataFrame:
    """Validate every archive, append the good ones to raw flights and report
    each file's fate (status, records, rows loaded)."""
    d = unpack_delivery(wh, archives, minimum)
    wh.append_raw(ar.raw_rows_of(d.loaded_records()))
    fate = d.report.select(
        "path", "year", "month", "status", "records",
        F.when(F.col("status") == "loaded", F.col("records")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"))
    wh.append_log("landing", fate.withColumn("logged_at", F.current_timestamp()))
    return fate


def raw_append(wh: Warehouse, archives: DataFrame) -> DataFrame:
    """Append the records of every usable archive to raw flights; one row per
    archive loaded, which the load log keeps as well."""
    d = unpack_delivery(wh, archives)
    wh.append_raw(ar.raw_rows_of(d.usable_records()))
    loaded = d.report.where("usable")
    wh.append_log("loads", _load_log(loaded, None))
    return loaded.select("path", "year", "month", F.col("records").alias("rows_loaded"))


def _load_log(files: DataFrame, run_id: int | None) -> DataFrame:
    return files.select(F.lit(run_id).cast("long").alias("run_id"), "path", "year", "month",
                        F.col("records").alias("rows_loaded"), F.current_timestamp().alias("loaded_at"))


def land(wh: Warehouse, records: DataFrame) -> None:
    """Store typed archive records in the lake, one folder per load period
    (``year=YYYY/month=MM``, zero padded).  The periods present in
    ``records`` are replaced as a whole; other periods are untouched."""
    year, month = archive_period("path")
    rows = records.select("path", *REQUIRED_COLUMNS,
                          F.format_string("%04d", year).alias("year"),
                          F.format_string("%02d", month).alias("month"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(wh.lake_path))


def land_period(wh: Warehouse, records: DataFrame, year: int, month: int) -> None:
    """Make ``records`` the lake's contents of one period, also if there are none."""
    records.select("path", *REQUIRED_COLUMNS).write.mode("overwrite").parquet(
        f"{wh.lake_path}/year={year:04d}/month={month:02d}")


def lake_partitioned_write(wh: Warehouse, archives: DataFrame) -> DataFrame:
    """Store each period's newest usable delivery under ``year=YYYY/month=MM``.

    A later delivery for a period replaces the earlier one; other periods are
    untouched (dynamic partition overwrite, committed at job end).
    """
    d = unpack_delivery(wh, archives)
    w = Window.partitionBy("year", "month").orderBy(F.col("modification_time").desc(), F.col("path").desc())
    newest = (d.report.where(F.col("usable") & F.col("year").isNotNull())
              .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
              .select("path", "year", "month", "records"))
    land(wh, ar.records_of(d.records, newest))
    for period in newest.where("records = 0").collect():
        land_period(wh, d.records.limit(0), period["year"], period["month"])
    return newest.select("year", "month", partition_path("year", "month").alias("partition_path"),
                         F.col("records").alias("rows"))


def raw_month_replace(wh: Warehouse, archives: DataFrame, path: str) -> DataFrame:
    """Replace one period's raw rows with the records of a corrected archive.

    The period comes from the archive's name; only that period's folders of
    the raw table and the lake are rewritten.  Running it twice gives the same table.
    """
    chosen = archives.where(F.col("path") == path)
    d = unpack_delivery(wh, chosen)
    verdict = d.report.select("usable", "year", "month").collect()
    if not verdict or not verdict[0]["usable"] or verdict[0]["year"] is None:
        raise ValidationError(f"not a usable archive: {path}")
    period = verdict[0]["year"], verdict[0]["month"]
    records = wh.materialize(d.usable_records(), "replacement")
    land_period(wh, records, *period)
    wh.replace_raw_period(ar.raw_rows_of(records), *period)
    return wh.raw()


# ---------------------------------------------------------------------------
# Dimensions and marts
# ---------------------------------------------------------------------------

def seed_load(wh: Warehouse, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Replace the carrier and airport dimension tables (fixed schemas, every row kept)."""
    c = carriers.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CARRIERS_SCHEMA.fields])
    a = airports.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AIRPORTS_SCHEMA.fields])
    wh.replace_tables({"carriers": c, "airports": a})
    return wh.spark.createDataFrame([(name, wh.rows(name)) for name in ("carriers", "airports")], "dimension string, rows bigint")


def staged_for_marts(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Staged flights for work that reduces or stores them at once; only repeated flights are shuffled."""
    return st.staged_apart(raw, wh.materialize(st.repeated_identities(raw), "repeated-flights"))


def build_marts(wh: Warehouse, raw: DataFrame, carriers: DataFrame, airports: DataFrame,
                staged: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three marts over ``raw`` (or over already ``staged`` flights):
    one staged cube, and a shuffle of repeated flights only."""
    if staged is None:
        staged = staged_for_marts(wh, raw)
    enriched = lk.enriched_flights(staged, carriers, airports)
    cube = wh.materialize(mt.flight_cube(enriched), "flight-cube")
    return mt.marts_from_cube(cube)


def rebuild_marts(wh: Warehouse, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Recompute all three marts from the whole raw table and replace them together.

    If another writer has changed the marts meanwhile, they are recomputed
    from the raw table as that writer left it.
    """
    while True:
        base = wh.state()
        try:
            wh.replace_tables(build_marts(wh, wh.raw(base), carriers, airports), "flight_month", base=base)
            return _mart_rows(wh)
        except Conflict:
            continue


def _mart_rows(wh: Warehouse) -> DataFrame:
    return wh.spark.createDataFrame([(name, wh.rows(name)) for name in MART_NAMES], "mart string, rows bigint")


def rebuild_and_check(wh: Warehouse, carriers: DataFrame, airports: DataFrame, run_id: int | None = None) -> DataFrame:
    """``rebuild_marts``, then the declared checks; staged flights are stored once for both.

    Returns the results of the checks and leaves the verdict to the caller.
    """
    checked = dict(qc.NOT_NULL_COLUMNS)["staged_flights"]
    while True:
        base = wh.state()
        staged, nulls = wh.materialize_checked(
            st.staged_flights(wh.raw(base)).select(*qc.CHECKED_FLIGHT_COLUMNS), "staged", checked)
        try:
            wh.replace_tables(build_marts(wh, wh.raw(base), carriers, airports, staged), "flight_month", base=base)
            return quality_gate(wh, run_id, raise_on_failure=False, staged_nulls=nulls)
        except Conflict:
            continue


def mart_table_write(wh: Warehouse, name: str, mart: DataFrame) -> DataFrame:
    """Store ``mart`` as table ``name``, replacing its previous contents atomically."""
    wh.replace_table(name, mart, "flight_month")
    return wh.table(name)


def staging_view(wh: Warehouse, name: str = "staged_flights") -> DataFrame:
    """Register staged flights as a view over the raw table.

    The view keeps only its SQL text, so every read looks up the loads in
    force: rows appended later appear without rebuilding anything, and no
    copy of staged rows is stored.  The text asks for as many partitions as
    the table needs now; register the view again once it has grown manyfold.
    """
    partitions = st.wanted_partitions(wh.raw().count(), wh.spark)
    wh.spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {st.staging_sql(f'({wh.raw_sql()})', partitions=partitions)}")
    return wh.spark.table(name)


def quality_gate(wh: Warehouse, run_id: int | None = None, raise_on_failure: bool = True,
                 staged_nulls: dict[str, int] | None = None) -> DataFrame:
    """Run the nine declared checks over staged flights and the stored marts,
    append the results to the check log, then fail when any check failed.

    The marts' nulls were counted when they were written.  ``staged_nulls``
    passes those of staged flights already counted for this raw table.
    """
    if staged_nulls is None:
        staged_nulls = st.staged_flights(wh.raw()).select(
            null_counts(dict(qc.NOT_NULL_COLUMNS)["staged_flights"]).alias("n")).first()["n"].asDict()
    nulls = {"staged_flights": staged_nulls, **{name: wh.nulls(name) for name in MART_NAMES}}
    results = qc.quality_gate_results(nulls, wh.table("delay_causes"))
    stamped = results.withColumns({"run_id": F.lit(run_id).cast("long"), "checked_at": F.current_timestamp()})
    wh.append_log("checks", stamped)
    stored = wh.spark.read.parquet(wh.log_path("checks"))
    run_filter = F.col("run_id").isNull() if run_id is None else F.col("run_id") == run_id
    latest = stored.where(run_filter)
    latest = latest.where(F.col("checked_at") == latest.agg(F.max("checked_at")).first()[0])
    out = latest.select("check_name", "failures", "passed")
    if raise_on_failure:
        qc.enforce(out)
    return out


# ---------------------------------------------------------------------------
# Monthly refresh and backfill
# ---------------------------------------------------------------------------

def run_period(run: DataFrame) -> Row:
    """(run_id, year, month, valid) of a one-row runs DataFrame (dag_runs columns)."""
    year, month, _ = period_columns(F.col("conf"), F.col("data_interval_start"))
    row = run.select("run_id", year.alias("year"), month.alias("month")).first()
    if row is None:
        raise ValidationError("no such run")
    return row


def _logged(wh: Warehouse, run_id: int) -> DataFrame:
    return wh.read_log("loads", LOAD_LOG_SCHEMA).where(F.col("run_id") == run_id).select("path")


def monthly_refresh(wh: Warehouse, archives: DataFrame, run: DataFrame, carriers: DataFrame,
                    airports: DataFrame, minimum: int = MIN_RECORDS_PER_FILE,
                    raise_on_check_failure: bool = True) -> DataFrame:
    """Load one run's period end to end.

    ``run`` holds the run's dag_runs row (its interval start and options
    decide the period).  Every file of the period is validated before
    anything is written; then the period is landed in the lake, appended to
    raw flights (files this run already appended are skipped, so a restarted
    run loads each file once), the marts are rebuilt over the whole raw table
    and checked.  The run summary is logged before the check verdict.
    """
    p = run_period(run)
    if p["month"] is None or not 1 <= p["month"] <= 12:
        raise ValidationError(f"run {p['run_id']}: invalid period {p['year']}-{p['month']}")
    year, month = archive_period("path")
    files = archives.where((year == p["year"]) & (month == p["month"]))
    d = unpack_delivery(wh, files, minimum)
    verdicts = d.report.groupBy("status").count().collect()
    if not verdicts:
        raise ValidationError(f"run {p['run_id']}: no file for {p['year']}-{p['month']:02d}")
    failing = sorted(r["status"] for r in verdicts if r["status"] != "loaded")
    if failing:
        raise ValidationError(f"run {p['run_id']}: files failed validation: {', '.join(failing)}")

    period_records = wh.materialize(ar.records_of(d.records, d.report), "period-records")
    land(wh, period_records)
    wh.append_raw(ar.raw_rows_of(period_records), p["run_id"])
    wh.append_log("loads", _load_log(d.report.join(_logged(wh, p["run_id"]), "path", "left_anti"), p["run_id"]))
    checks = rebuild_and_check(wh, carriers, airports, p["run_id"])
    failed = checks.where(~F.col("passed")).count()
    loaded = wh.read_log("loads", LOAD_LOG_SCHEMA).where(F.col("run_id") == p["run_id"])
    summary = loaded.agg(F.count(F.lit(1)).alias("files_loaded"),
                         F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded")).first()
    row = (p["run_id"], p["year"], p["month"], summary["files_loaded"], summary["rows_loaded"],
           wh.raw().count(), *[wh.rows(n) for n in MART_NAMES], failed)
    schema = ("run_id bigint, year int, month int, files_loaded bigint, rows_loaded bigint, raw_rows bigint, "
              "airline_rows bigint, airport_rows bigint, cause_rows bigint, checks_failed bigint")
    out = wh.spark.createDataFrame([row], schema)
    wh.append_log("refresh_runs", out)
    wh.drop_staged()
    if raise_on_check_failure and failed:
        raise qc.QualityGateError(f"run {p['run_id']}: {failed} data-quality checks failed")
    return out


def refresh_for_interval(wh: Warehouse, archives: DataFrame, run_id: int, interval_start: datetime.datetime,
                         options: dict | None, carriers: DataFrame, airports: DataFrame,
                         minimum: int = MIN_RECORDS_PER_FILE) -> DataFrame:
    """The monthly refresh as a scheduler triggers it: a run id, the start of
    the run's data interval and its trigger options (``{"year": 2023,
    "month": 5}`` to load a given period, else the month before the interval
    start)."""
    conf = None if options is None else json.dumps(options)
    run = wh.spark.createDataFrame([(run_id, conf, interval_start)],
                                   "run_id bigint, conf string, data_interval_start timestamp")
    return monthly_refresh(wh, archives, run, carriers, airports, minimum)


BACKFILL_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("files", T.LongType()), T.StructField("rows_loaded", T.LongType()),
])


def _test_name(position):
    """Name of the file test at 1-based ``position`` of the test order; NULL for NULL."""
    name = None
    for i, test in enumerate(ar.FILE_TESTS, start=1):
        name = F.when(position == i, F.lit(test)) if name is None else name.when(position == i, F.lit(test))
    return name


def backfill(wh: Warehouse, archives: DataFrame, carriers: DataFrame, airports: DataFrame,
             periods: DataFrame | None = None, minimum: int = MIN_RECORDS_PER_FILE,
             job_id: int | None = None) -> DataFrame:
    """Load many periods in one job, as if refreshed month by month in order.

    One read of all files; a period with any failing file loads nothing and
    reports the first failing test over its files.  Loaded periods are landed
    in the lake and appended, and the marts are rebuilt and checked once at
    the end; the check log has the results.  A job restarted with its
    ``job_id`` skips the files it already loaded; without one, every call is a
    job of its own.  ``periods`` (year, month) defaults to
    every period named by a delivered file.
    """
    job_id = time.time_ns() if job_id is None else job_id
    d = unpack_delivery(wh, archives, minimum)
    named = d.report.where(F.col("year").isNotNull())
    if periods is not None:
        named = named.join(periods.select("year", "month").distinct(), ["year", "month"], "inner")
    rank = F.array_position(F.array(*[F.lit(t) for t in ar.FILE_TESTS]), F.col("status"))
    per_period = named.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.min(F.when(F.col("status") != "loaded", rank)).alias("_first_fail"),
        F.sum("records").alias("_records"))
    judged = per_period.select(
        "year", "month",
        F.when(F.col("_first_fail").isNull(), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        _test_name(F.col("_first_fail")).alias("reason"),
        "files",
        F.when(F.col("_first_fail").isNull(), F.col("_records")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"))
    if periods is not None:
        missing = periods.select("year", "month").distinct().join(judged, ["year", "month"], "left_anti")
        judged = judged.unionByName(missing.select(
            "year", "month", F.lit("failed").alias("status"), F.lit("missing").alias("reason"),
            F.lit(0).cast("long").alias("files"), F.lit(0).cast("long").alias("rows_loaded")))
    judged = wh.materialize(judged, "backfill-periods")

    before = wh.loaded_files(job_id)
    to_load = wh.materialize(named.join(judged.where(F.col("status") == "loaded").select("year", "month"), ["year", "month"], "left_semi"),
                             "backfill-files")
    records = ar.records_of(d.records, to_load)
    land(wh, records)
    wh.append_raw(ar.raw_rows_of(records), job_id)
    wh.append_log("loads", _load_log(to_load.join(_logged(wh, job_id), "path", "left_anti"), job_id))
    rebuild_and_check(wh, carriers, airports, job_id)
    appended = to_load.where(~F.col("path").isin(before)).groupBy("year", "month").agg(F.sum("records").alias("_appended"))
    out = judged.join(appended, ["year", "month"], "left").withColumn(
        "rows_loaded", F.coalesce("_appended", F.lit(0)).cast("long")).select(*BACKFILL_SCHEMA.names)
    out = wh.spark.createDataFrame(out.collect(), BACKFILL_SCHEMA)  # one row per period
    wh.drop_staged()
    return out


def rows_of_months(raw: DataFrame, months: DataFrame) -> DataFrame:
    """Raw rows whose flight month is one of ``months``.

    The first and last month bound the dates that the Parquet scan reads; a
    semi join picks the months between them.
    """
    first, end, undated = months.agg(F.min("flight_month"), F.add_months(F.max("flight_month"), 1),
                                      F.count_if(F.col("flight_month").isNull())).first()
    date = F.col("FlightDate")
    bounds = (date >= F.lit(first)) & (date < F.lit(end)) if first else F.lit(False)
    near = raw.where(bounds | date.isNull() if undated else bounds)
    chosen = lk.size_checked_broadcast(months.select(F.col("flight_month").alias("_month")).distinct())
    return near.join(chosen, month_trunc(date).eqNullSafe(F.col("_month")), "left_semi")


def mart_month_upsert(wh: Warehouse, archives: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Append a batch of usable archives and merge its months into the marts.

    Only the flight months the batch touches are recomputed (a month's
    figures depend only on flights of that month, deduplication included), and
    only their rows are replaced.  The carrier mart's change column looks back
    to the carrier's month before, so months after a touched one are rewritten
    too where it differs.  The result equals a full rebuild.  If another writer
    has changed one of these months meanwhile, they are computed again.
    """
    d = unpack_delivery(wh, archives)
    batch = wh.materialize(ar.raw_rows_of(d.usable_records()), "upsert-batch")
    touched = wh.materialize(
        batch.select(month_trunc("FlightDate").alias("flight_month")).distinct(), "upsert-months")
    wh.append_raw(batch)

    months = [r["flight_month"] for r in touched.collect()]
    while True:
        base = wh.state()
        fresh = build_marts(wh, rows_of_months(wh.raw(base), touched), carriers, airports)
        airline, changed = _merged_airline_mart(wh, wh.table("airline_performance", base), fresh["airline_performance"], months)
        try:
            wh.replace_tables({**fresh, "airline_performance": airline}, "flight_month", base=base,
                              months={**dict.fromkeys(MART_NAMES, months), "airline_performance": changed})
            return wh.table("airline_performance")
        except Conflict:
            continue


def _merged_airline_mart(wh: Warehouse, old: DataFrame, fresh: DataFrame, months: list[datetime.date | None]) -> tuple[DataFrame, list]:
    """New rows of the carrier mart for ``months`` and those whose change column they alter, and the list of all these months."""
    month = F.col("flight_month")
    given = [m for m in months if m is not None]
    touched = F.coalesce(month.isin(given), F.lit(None in months))
    merged = old.where(~touched).withColumn("_before", F.struct("on_time_pct_mom_change")).unionByName(
        fresh.withColumn("_before", F.lit(None).cast("struct<on_time_pct_mom_change:double>")))
    merged = wh.materialize(mt.with_mom_change(merged.drop("on_time_pct_mom_change")), "upsert-airline")
    altered = merged.where(F.col("_before").isNull() | ~F.col("on_time_pct_mom_change").eqNullSafe(F.col("_before.on_time_pct_mom_change")))
    changed = sorted({*months, *(r["flight_month"] for r in altered.select("flight_month").distinct().collect())}, key=str)
    keys = [m for m in changed if m is not None]
    return merged.where(F.coalesce(month.isin(keys), F.lit(None in changed))).select(*AIRLINE_COLUMNS), changed
