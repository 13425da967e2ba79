"""Physical plans: what runs where, checked through ``explain``."""

import contextlib
import io

import pytest

from tarmac import queries as q
from tarmac.operators import lookup as lk
from tarmac.operators import marts as mt
from tarmac.operators import staging as st
from tarmac.sources.tables import read_airports, read_carriers, read_raw

from tests.helpers import bag


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    staged = st.staged_flights(read_raw(spark, sf001))
    return lk.enriched_flights(staged, read_carriers(spark, sf001), read_airports(spark, sf001))


def test_diverted_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(st.staged_flights(read_raw(spark, sf001)))
    assert "PushedFilters: [Or(IsNull(Diverted),EqualTo(Diverted,0.0))]" in plan


def test_dimensions_are_broadcast(enriched):
    plan = plan_of(mt.flight_cube(enriched))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "partial_count" in plan


def test_marts_stay_in_the_jvm(spark, sf001, enriched):
    for df in (mt.airline_performance(enriched), mt.airport_delays(enriched),
               mt.delay_causes(enriched), q.executive_kpis(spark, sf001)):
        plan = plan_of(df)
        for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_shuffle_join_fallback_gives_the_same_rows(spark, sf001, enriched):
    expected = bag(enriched.collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = st.staged_flights(read_raw(spark, sf001))
        shuffled = lk.enriched_flights(staged, read_carriers(spark, sf001), read_airports(spark, sf001),
                                       max_rows=0)
        assert "SortMergeJoin" in plan_of(shuffled)
        assert bag(shuffled.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_top_k_is_a_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(q.worst_airports(spark, sf001))


def test_upsert_reads_only_touched_months(spark, sf001):
    import datetime

    from tarmac.plans.refresh import rows_of_months

    months = spark.createDataFrame([(datetime.date(2021, 8, 1),)], "flight_month date")
    plan = plan_of(rows_of_months(read_raw(spark, sf001), months))
    assert "GreaterThanOrEqual(FlightDate,2021-08-01)" in plan
    assert "LessThan(FlightDate,2021-09-01)" in plan
