"""Properties of the load and rebuild jobs, on the smallest tables."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tarmac.operators import quality as qc
from tarmac.plans import refresh as rf
from tarmac.plans.warehouse import Warehouse
from tarmac.session import new_run_dir
from tarmac.sources.tables import read_airports, read_carriers, read_raw, read_table

from tests.helpers import bag

# At this scale every delivered file is below the production minimum of
# 1,000 records, so the jobs are exercised with a minimum of one record.
MINIMUM = 1


def fresh(spark, tables, label, with_raw=True):
    wh = Warehouse(spark, new_run_dir(spark, label))
    if with_raw:
        wh.create_raw(read_raw(spark, tables))
    return wh


def marts_of(wh):
    return {name: bag(wh.table(name).collect()) for name in rf.MART_NAMES}


def run_row(spark, run_id, year, month):
    when = datetime.datetime(2030, 1, 1, 6, tzinfo=datetime.timezone.utc)
    conf = json.dumps({"year": year, "month": month})
    return spark.createDataFrame([(run_id, conf, when)], "run_id long, conf string, data_interval_start timestamp")


@pytest.fixture(scope="module")
def dims(spark, sf001):
    return read_carriers(spark, sf001), read_airports(spark, sf001)


@pytest.fixture(scope="module")
def archives(spark, sf001):
    return read_table(spark, sf001, "month_archives")


def test_loading_twice_doubles_raw_but_not_marts(spark, sf001, dims, archives):
    wh = fresh(spark, sf001, "twice")
    before = wh.raw().count()
    first = rf.raw_append(wh, archives).agg(F.sum("rows_loaded")).first()[0]
    rf.rebuild_marts(wh, *dims)
    once = marts_of(wh)
    rf.raw_append(wh, archives)
    rf.rebuild_marts(wh, *dims)
    assert wh.raw().count() == before + 2 * first
    assert marts_of(wh) == once


def test_landing_ingest_loads_only_files_that_pass(spark, sf001, archives):
    wh = fresh(spark, sf001, "landing")
    before = wh.raw().count()
    report = rf.landing_ingest(wh, archives, minimum=MINIMUM).collect()
    loaded = sum(r.rows_loaded for r in report)
    assert {r.status for r in report} >= {"loaded", "unreadable", "no_csv", "missing_columns"}
    assert all(r.rows_loaded == (r.records if r.status == "loaded" else 0) for r in report)
    assert wh.raw().count() == before + loaded
    strict = rf.landing_ingest(fresh(spark, sf001, "landing-strict"), archives).collect()
    assert all(r.rows_loaded == 0 for r in strict)


def test_backfill_equals_month_by_month(spark, sf001, dims, archives):
    one = fresh(spark, sf001, "backfill")
    periods = rf.backfill(one, archives, *dims, minimum=MINIMUM, job_id=11).collect()
    loaded = sorted((r.year, r.month) for r in periods if r.status == "loaded")
    assert loaded
    many = fresh(spark, sf001, "monthly")
    for i, (y, m) in enumerate(loaded):
        try:
            rf.monthly_refresh(many, archives, run_row(spark, 100 + i, y, m), *dims, minimum=MINIMUM)
        except qc.QualityGateError:
            pass
    assert one.raw().count() == many.raw().count()
    assert marts_of(one) == marts_of(many)
    # A restarted backfill skips what it already loaded.
    rows = one.raw().count()
    rf.backfill(one, archives, *dims, minimum=MINIMUM, job_id=11)
    assert one.raw().count() == rows


def test_restarted_refresh_loads_each_file_once(spark, sf001, dims, archives):
    wh = fresh(spark, sf001, "restart")
    ok = rf.backfill(fresh(spark, sf001, "probe"), archives, *dims, minimum=MINIMUM)
    y, m = ok.where(F.col("status") == "loaded").orderBy("year", "month").select("year", "month").first()
    before = wh.raw().count()

    def refresh(run_id):
        try:
            return rf.monthly_refresh(wh, archives, run_row(spark, run_id, y, m), *dims, minimum=MINIMUM)
        except qc.QualityGateError:
            return None

    refresh(7)
    once = wh.raw().count()
    assert once > before
    refresh(7)
    assert wh.raw().count() == once
    refresh(8)
    assert wh.raw().count() == before + 2 * (once - before)


def test_refresh_validates_before_writing(spark, sf001, dims, archives):
    wh = fresh(spark, sf001, "invalid")
    before = wh.raw().count()
    with pytest.raises(rf.ValidationError):
        rf.monthly_refresh(wh, archives, run_row(spark, 1, 2023, 13), *dims)
    with pytest.raises(rf.ValidationError):
        rf.monthly_refresh(wh, archives, run_row(spark, 2, 2025, 11), *dims, minimum=MINIMUM)
    assert wh.raw().count() == before


def test_upsert_equals_full_rebuild(spark, sf001, dims, archives):
    wh = fresh(spark, sf001, "upsert")
    rf.rebuild_marts(wh, *dims)
    merged = bag(rf.mart_month_upsert(wh, archives, *dims).collect())
    upserted = marts_of(wh)
    full = fresh(spark, sf001, "upsert-full")
    rf.raw_append(full, archives)
    rf.rebuild_marts(full, *dims)
    assert merged == marts_of(full)["airline_performance"]
    assert upserted == marts_of(full)


def test_month_replace_is_idempotent_and_local(spark, sf001, archives):
    wh = fresh(spark, sf001, "replace")
    d = rf.unpack_delivery(wh, archives)
    target = d.report.where("usable").orderBy("path").first()
    others = bag(wh.raw().where((F.col("year") != target.year) | (F.col("month") != target.month)).collect())
    once = bag(rf.raw_month_replace(wh, archives, target.path).collect())
    twice = bag(rf.raw_month_replace(wh, archives, target.path).collect())
    assert once == twice
    period = wh.raw().where((F.col("year") == target.year) & (F.col("month") == target.month))
    assert period.count() == target.records
    assert bag(wh.raw().where((F.col("year") != target.year) | (F.col("month") != target.month)).collect()) == others


def test_staging_view_sees_appended_rows(spark, sf001, archives):
    wh = fresh(spark, sf001, "view")
    view = rf.staging_view(wh, "staged_view_test")
    before = view.count()
    rf.raw_append(wh, archives)
    after = spark.table("staged_view_test").count()
    assert after > before


def test_gate_writes_results_then_raises(spark, sf001, dims):
    wh = fresh(spark, sf001, "gate")
    bad = read_raw(spark, sf001).limit(5).withColumn("Reporting_Airline", F.lit(None).cast("string"))
    wh.append_raw(bad)
    rf.rebuild_marts(wh, *dims)
    with pytest.raises(qc.QualityGateError):
        rf.quality_gate(wh)
    logged = spark.read.parquet(wh.log_path("checks"))
    assert logged.where(~F.col("passed")).count() >= 1


def test_tables_are_replaced_not_appended(spark, sf001, dims):
    wh = fresh(spark, sf001, "replace-table", with_raw=False)
    first = rf.seed_load(wh, *dims).collect()
    second = rf.seed_load(wh, *dims).collect()
    assert first == second
    assert wh.table("carriers").count() == dims[0].count()
    mart = spark.createDataFrame([(datetime.date(2023, 1, 1), 1)], "flight_month date, n int")
    rf.mart_table_write(wh, "m", mart)
    assert rf.mart_table_write(wh, "m", mart).count() == 1


def test_lake_keeps_newest_delivery_per_period(spark, sf001, archives):
    wh = fresh(spark, sf001, "lake", with_raw=False)
    out = rf.lake_partitioned_write(wh, archives).collect()
    lake = spark.read.parquet(wh.lake_path)
    per_period = {(r.year, r.month): r["count"] for r in lake.groupBy("year", "month").count().collect()}
    assert per_period == {(r.year, r.month): r.rows for r in out}
    assert all(len(r.partition_path) == len("year=2023/month=05") for r in out)
    assert lake.select("path").distinct().count() == len(out)


def test_staging_sql_matches_staging_dataframe(spark, sf001, odd):
    from tarmac.operators import staging as st
    for folder in (sf001, odd):
        read_raw(spark, folder).createOrReplaceTempView("raw_for_sql_test")
        via_sql = spark.sql(st.staging_sql("raw_for_sql_test"))
        assert via_sql.columns == st.staged_flights(read_raw(spark, folder)).columns
        assert bag(via_sql.collect()) == bag(st.staged_flights(read_raw(spark, folder)).collect())


def test_backfill_reason_is_null_for_loaded_periods(spark, sf001, dims, archives):
    wh = fresh(spark, sf001, "reasons")
    rows = rf.backfill(wh, archives, *dims, minimum=MINIMUM).collect()
    assert any(r.status == "loaded" for r in rows) and any(r.status == "failed" for r in rows)
    for r in rows:
        assert (r.reason is None) == (r.status == "loaded")
        assert r.reason in (None, *rf.ar.FILE_TESTS)
        assert (r.rows_loaded > 0) == (r.status == "loaded")


def test_corrected_reports_keep_what_staging_keeps(spark, odd):
    from tarmac.operators import staging as st
    from tarmac.schemas import FLIGHT_IDENTITY, TYPED_COLUMNS

    raw = read_raw(spark, odd)
    report = st.corrected_reports(raw)
    kept = report.where("kept")
    assert kept.count() == report.select(*FLIGHT_IDENTITY).distinct().count()
    # The kept version's copies equal those of the staged survivor's exact row.
    staged = st.staged_flights(raw).select(*TYPED_COLUMNS)
    typed = st.typed_projection(st.exclude_diverted(raw))
    survivor_copies = typed.join(staged, [typed[c].eqNullSafe(staged[c]) for c in TYPED_COLUMNS], "left_semi") \
        .groupBy(*FLIGHT_IDENTITY).count()
    cond = [kept[c].eqNullSafe(survivor_copies[c]) for c in FLIGHT_IDENTITY]
    joined = kept.join(survivor_copies, cond, "inner").select(kept["copies"], survivor_copies["count"]).collect()
    assert len(joined) == kept.count()
    assert all(r["copies"] == r["count"] for r in joined)
