"""Work on all reports of a flight: the same rows whether its identity is rare or very common."""

import pytest

from tarmac import queries
from tarmac.operators import staging as st
from tarmac.plans import refresh as rf
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.tables import read_airports, read_carriers, read_raw
from tests.helpers import bag, flight, raw_frame


@pytest.fixture(scope="module")
def raw(spark):
    common = [flight("2023-05-01", "QK", 1, "AAA", float(i % 3)) for i in range(40)]
    undated = [{**flight("2023-05-01", " QK", 2, None, 20.0, year=2023, month=5), "FlightDate": None}] * 30
    rare = [flight("2023-05-02", "QK", i, "BBB", 5.0) for i in range(20)] + [flight("2023-05-02", "QK", 3, "BBB", 4.0)]
    return raw_frame(spark, common + undated + rare).repartition(4)


@pytest.mark.parametrize("work, rows", [
    (lambda raw, n: st.dedup_flights(st.add_delay_flags(st.typed_projection(raw)), crowded_rows=n), 22),
    (lambda raw, n: st.duplicate_profile(raw, n), 3),
    (lambda raw, n: st.corrected_reports(raw, n), 5),
])
def test_common_identities_give_the_same_rows(raw, work, rows):
    expected = bag(work(raw, 1000).collect())
    assert expected.total() == rows
    assert bag(work(raw, 25).collect()) == expected and bag(work(raw, 0).collect()) == expected


def test_view_treats_common_identities_alike(spark, raw, monkeypatch):
    raw.createOrReplaceTempView("reports_of_flights")
    expected = bag(st.staged_flights(raw).collect())
    for limit in (25, st.CROWDED_ROWS):
        monkeypatch.setattr(st, "CROWDED_ROWS", limit)
        assert bag(spark.sql(st.staging_sql("reports_of_flights")).collect()) == expected


def test_flights_are_shuffled_unsorted(spark, sf001):
    """Sorting each part of the table before the shuffle would spill whole parts to disk."""
    staged = queries.staged_flights(spark, sf001)
    staged.collect()
    plan = staged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert "Sort [" not in plan[plan.index("Exchange hashpartitioning"):plan.index("FileScan")]


def test_larger_tables_are_sorted_in_more_tasks(raw, monkeypatch):
    expected = bag(st.staged_flights(raw).collect())
    monkeypatch.setattr(st, "TASK_ROWS", 4)
    staged = st.staged_flights(raw)
    assert staged.rdd.getNumPartitions() == 23  # 91 reports
    assert bag(staged.collect()) == expected


def test_view_of_a_larger_table_is_sorted_in_more_tasks(spark, raw, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_raw(raw)
    monkeypatch.setattr(st, "TASK_ROWS", 4)
    view = rf.staging_view(wh, "view_of_many_tasks")
    assert "REPARTITION_BY_NUM" in view._jdf.queryExecution().executedPlan().toString()
    assert bag(view.collect()) == bag(st.staged_flights(raw).collect())


@pytest.mark.parametrize("listed, shuffled", [(200, 72), (0, 72)])
def test_marts_shuffle_repeated_flights_only(spark, sf001, raw, tmp_path, monkeypatch, listed, shuffled):
    rows, dedup = [], st.dedup_flights
    expected = bag(st.staged_flights(raw).collect())
    monkeypatch.setattr(st, "SLOT_REPEATED", listed)
    monkeypatch.setattr(st, "dedup_flights", lambda typed, **options: rows.append(typed.count()) or dedup(typed, **options))
    marts = rf.build_marts(Warehouse(spark, str(tmp_path)), raw, read_carriers(spark, sf001), read_airports(spark, sf001))
    assert marts["airline_performance"].agg({"total_flights": "sum"}).first()[0] == expected.total()
    assert rows == [shuffled]  # of 91 reports
    assert bag(st.staged_apart(raw, st.repeated_identities(raw)).collect()) == expected


def check_shuffled_reports(spark, sf001, monkeypatch, query):
    rows, dedup = [], st.dedup_flights
    monkeypatch.setattr(st, "dedup_flights", lambda typed, **options: rows.append(typed.count()) or dedup(typed, **options))
    query(spark, sf001)
    assert len(rows) == 1 and rows[0] < read_raw(spark, sf001).count() / 5


def test_routes_shuffle_repeated_flights_only(spark, sf001, monkeypatch):
    check_shuffled_reports(spark, sf001, monkeypatch, queries.route_performance)


def test_delay_risk_shuffles_repeated_flights_only(spark, sf001, monkeypatch):
    check_shuffled_reports(spark, sf001, monkeypatch, queries.delay_risk)


def test_report_pages_shuffle_repeated_flights_only(spark, sf001, monkeypatch):
    check_shuffled_reports(spark, sf001, monkeypatch, queries.dashboard_publish)


def test_delay_flags_are_derived_after_the_shuffle(raw):
    raw.createOrReplaceTempView("reports_without_flags")
    for staged in (st.staged_flights(raw), raw.sparkSession.sql(st.staging_sql("reports_without_flags"))):
        plan = staged._jdf.queryExecution().optimizedPlan()
        above, below = plan.toString().split("Window [", 1)
        assert "_copy" in above and "CASE WHEN" not in below.split("Window [")[0]


def test_stored_mart_is_computed_once(spark, sf001, monkeypatch):
    sources, write = [], rf.mart_table_write
    monkeypatch.setattr(rf, "mart_table_write", lambda wh, name, mart: sources.append(mart.inputFiles()) or write(wh, name, mart))
    assert queries.mart_table_write(spark, sf001).count() > 0
    assert len(sources) == 2 and not any("ontime_rows" in file for files in sources for file in files)
