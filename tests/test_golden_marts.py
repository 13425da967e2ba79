"""A hand-worked case: eleven raw rows, and the marts, report tables and checks they must produce."""

import datetime

import pytest

from tarmac.operators import lookup as lk
from tarmac.operators import marts as mt
from tarmac.operators import quality as qc
from tarmac.operators import staging as st
from tarmac.plans import dashboard as db
from tarmac.schemas import DAG_RUNS_SCHEMA

from tests.helpers import flight, raw_frame

D = datetime.date


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, [
        flight("2023-01-05", "C0", 1, "A0", -3.0),
        flight("2023-01-05", " C0 ", 1, "A0", -3.0),
        flight("2023-01-06", "C0", 2, "A0", 15.0, diverted=None, causes=(0.0, 0.0, 20.0, 0.0, 0.0)),
        flight("2023-01-07", "C0", 3, "A0", 16.0, causes=(10.0, 0.0, 0.0, 0.0, 10.0)),
        flight("2023-01-08", "C0", 4, "A0", None, cancelled=1.0),
        flight("2023-01-09", "C0", 5, "A0", 121.0, cancelled=1.0),
        flight("2023-01-10", "C0", 6, "A0", 60.0, diverted=1.0),
        flight("2023-03-01", "C0", 7, "A0", 30.0, causes=(0.0, 0.0, 0.0, 30.0, 0.0)),
        flight("2023-03-02", "C0", 8, "A0", 0.0),
        flight("2023-04-01", "C14", 9, "A20", 61.0),
        flight("2023-05-01", "C0", 10, "A0", 5.0),
    ])


@pytest.fixture(scope="module")
def dims(spark):
    carriers = spark.createDataFrame([("C0", "Carrier zero", "Legacy")], "carrier_code string, carrier_name string, carrier_group string")
    airports = spark.createDataFrame([("A0", "Airport zero", "Seed city 0", "ZZ", 25.0, -70.0)],
                                     "airport_code string, airport_name string, city string, state string, "
                                     "latitude double, longitude double")
    return carriers, airports


@pytest.fixture(scope="module")
def enriched(raw, dims):
    return lk.enriched_flights(st.staged_flights(raw), *dims).cache()


def rows(df, *columns):
    """Rows as tuples, in a fixed order."""
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_staging_drops_diverted_and_duplicates(enriched):
    cats = sorted((r.flight_number, r.delay_category) for r in enriched.collect())
    assert cats == [("1", "on_time"), ("10", "minor"), ("2", "minor"), ("3", "moderate"), ("4", "on_time"),
                    ("5", "extreme"), ("7", "moderate"), ("8", "on_time"), ("9", "severe")]


def test_airline_performance(enriched):
    got = {(r.flight_month, r.carrier_code): r for r in mt.airline_performance(enriched).collect()}
    jan = got[(D(2023, 1, 1), "C0")]
    assert (jan.total_flights, jan.cancelled_flights, jan.delayed_flights, jan.on_time_flights) == (5, 2, 2, 2)
    assert (jan.on_time_pct, jan.cancellation_pct, jan.avg_delay_min_delayed) == (40.0, 40.0, 68.5)
    assert (jan.total_carrier_delay_min, jan.total_weather_delay_min, jan.total_nas_delay_min,
            jan.total_security_delay_min, jan.total_late_aircraft_delay_min) == (10.0, 0.0, 20.0, 0.0, 10.0)
    assert jan.on_time_pct_mom_change is None
    mar = got[(D(2023, 3, 1), "C0")]
    assert (mar.total_flights, mar.on_time_pct, mar.avg_delay_min_delayed, mar.on_time_pct_mom_change) == \
        (2, 50.0, 30.0, 10.0)
    apr = got[(D(2023, 4, 1), "C14")]
    assert (apr.carrier_name, apr.delayed_flights, apr.on_time_pct, apr.on_time_pct_mom_change) == \
        (None, 1, 0.0, None)
    assert apr.total_carrier_delay_min is None
    may = got[(D(2023, 5, 1), "C0")]
    assert (may.on_time_pct, may.avg_delay_min_delayed, may.on_time_pct_mom_change) == (100.0, None, 50.0)


def test_airport_delays(enriched):
    got = {(r.flight_month, r.origin_airport_code): r for r in mt.airport_delays(enriched).collect()}
    assert got[(D(2023, 1, 1), "A0")].dominant_delay_cause == "NAS / ATC"
    assert (got[(D(2023, 1, 1), "A0")].delay_rate_pct, got[(D(2023, 1, 1), "A0")].avg_delay_min) == (40.0, 68.5)
    assert got[(D(2023, 3, 1), "A0")].dominant_delay_cause == "Late aircraft"
    a20 = got[(D(2023, 4, 1), "A20")]
    assert (a20.origin_airport_name, a20.origin_lat, a20.delay_rate_pct, a20.dominant_delay_cause) == \
        (None, None, 100.0, "NAS / ATC")
    assert got[(D(2023, 5, 1), "A0")].dominant_delay_cause == "NAS / ATC"


def test_delay_causes(enriched):
    got = {r.flight_month: r for r in mt.delay_causes(enriched).collect()}
    assert sorted(got) == [D(2023, 1, 1), D(2023, 3, 1), D(2023, 4, 1)]
    jan = got[D(2023, 1, 1)]
    assert (jan.total_delay_min, jan.late_aircraft_pct, jan.carrier_pct, jan.weather_pct, jan.nas_pct) == \
        (20.0, 50.0, 50.0, 0.0, 0.0)
    mar = got[D(2023, 3, 1)]
    assert (mar.security_delay_min, mar.total_delay_min, mar.late_aircraft_pct) == (30.0, 30.0, 0.0)
    apr = got[D(2023, 4, 1)]
    assert (apr.total_delay_min, apr.nas_pct) == (None, None)


def test_cube_rollup_equals_direct_marts(enriched):
    rolled = mt.marts_from_cube(mt.flight_cube(enriched))
    direct = {"airline_performance": mt.airline_performance(enriched),
              "airport_delays": mt.airport_delays(enriched), "delay_causes": mt.delay_causes(enriched)}
    for name, df in direct.items():
        assert sorted(map(tuple, rolled[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_a_missing_month_comes_before_all_others(spark, dims):
    undated = flight("2023-01-01", "C0", 1, "A0", 0.0) | {"FlightDate": None}
    raw = raw_frame(spark, [undated, flight("2023-01-05", "C0", 2, "A0", 30.0)])
    mart = mt.airline_performance(lk.enriched_flights(st.staged_flights(raw), *dims))
    assert rows(mart, "flight_month", "on_time_pct", "on_time_pct_mom_change") == [
        (None, 100.0, None), (D(2023, 1, 1), 0.0, -100.0)]


def test_headline_figures(enriched):
    assert rows(db.executive_kpis(enriched)) == [(9, 44.4, 57.0, 22.22)]


def test_carrier_pages(enriched):
    mart = mt.airline_performance(enriched)
    assert rows(db.on_time_trend(mart), "carrier_code", "flight_month", "on_time_pct") == [
        ("C0", D(2023, 1, 1), 40.0), ("C0", D(2023, 3, 1), 50.0), ("C0", D(2023, 5, 1), 100.0), ("C14", D(2023, 4, 1), 0.0)]
    assert rows(db.carrier_scorecard(mart).drop("carrier_name", "carrier_group")) == [
        (D(2023, 4, 1), "C14", 1, 0.0, 0.0, 61.0, None), (D(2023, 5, 1), "C0", 1, 100.0, 0.0, None, 50.0)]
    assert rows(db.carrier_cause_minutes(mart)) == [
        ("C0", "Carrier", 10.0), ("C0", "Late aircraft", 10.0), ("C0", "NAS / ATC", 20.0), ("C0", "Security", 30.0),
        ("C0", "Weather", 0.0), ("C14", "Carrier", None), ("C14", "Late aircraft", None), ("C14", "NAS / ATC", None),
        ("C14", "Security", None), ("C14", "Weather", None)]
    assert rows(db.carrier_slicer(mart, ["C14"]), "carrier_code", "total_flights") == [("C14", 1)]


def test_cause_mix_covers_delayed_flights_only(enriched):
    assert rows(db.cause_mix(mt.delay_causes(enriched))) == [
        ("Carrier", 10.0, 20.0), ("Late aircraft", 10.0, 20.0), ("NAS / ATC", 0.0, 0.0), ("Security", 30.0, 60.0),
        ("Weather", 0.0, 0.0)]


def test_airport_pages(enriched):
    mart = mt.airport_delays(enriched)
    assert rows(db.airport_map_points(mart)) == [("A0", "Airport zero", 25.0, -70.0, 8, 3, 37.5)]
    assert rows(db.worst_airports(enriched)) == [(1, "A20", 1, 61.0), (2, "A0", 3, 55.7)]
    assert rows(db.worst_airports(enriched, 1)) == [(1, "A20", 1, 61.0)]
    assert rows(db.airport_summary(enriched)) == [
        ("A0", "Airport zero", "City A0", "S1", 8, 3, 37.5, 55.7, "NAS / ATC"),
        ("A20", None, "City A20", "S1", 1, 1, 100.0, 61.0, "NAS / ATC")]
    assert db.state_slicer(mart, ["S1"]).count() == 4
    assert db.state_slicer(mart, ["s1"]).count() == 0


def test_load_figures(spark, raw, enriched):
    at = datetime.datetime(2023, 6, 1, 6)
    runs = [(i, "refresh", "manual", at, at, None, state, at, at, at + datetime.timedelta(days=i))
            for i, state in enumerate(["success", "success", "failed"])]
    got = db.load_kpis(raw, enriched, spark.createDataFrame(runs, DAG_RUNS_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(4, 11, 44.4, at + datetime.timedelta(days=1))]


def test_duplicate_reports(raw, enriched):
    assert rows(st.duplicate_profile(raw), "flight_number", "copies", "versions", "conflicting") == [("1", 2, 1, False)]
    assert rows(st.dedup_summary(raw, enriched)) == [
        (D(2023, 1, 1), 7, 1, 5, 1), (D(2023, 3, 1), 2, 0, 2, 0), (D(2023, 4, 1), 1, 0, 1, 0), (D(2023, 5, 1), 1, 0, 1, 0)]


def test_late_arrivals_count_every_row(spark):
    raw = raw_frame(spark, [flight("2022-12-05", "C0", 1, "A0", 0.0), flight("2022-12-05", "C0", 1, "A0", 0.0, year=2023, month=2),
                            {"year": 2023, "month": 2}])
    assert rows(db.late_arrivals(raw)) == [(None, None, 1), (D(2022, 12, 1), 0, 1), (D(2022, 12, 1), 2, 1)]


def test_checks(enriched, dims):
    carriers, airports = dims
    assert rows(qc.unmatched_codes(enriched, carriers, airports)) == [("carrier", "C14", 1), ("dest", "A1", 9), ("origin", "A20", 1)]
    assert rows(qc.mart_reconciliation(enriched, enriched, mt.airline_performance(enriched), mt.airport_delays(enriched))) == [
        (D(2023, 1, 1), 5, 5, 5, 5, True), (D(2023, 3, 1), 2, 2, 2, 2, True), (D(2023, 4, 1), 1, 1, 1, 1, True),
        (D(2023, 5, 1), 1, 1, 1, 1, True)]
    causes = mt.delay_causes(enriched)
    assert rows(qc.check_unique(causes, carriers, airports)) == []
    assert rows(qc.check_unique(causes, carriers.union(carriers), airports)) == [
        ("carriers", "carrier_code", "C0", 2)]
    odd = enriched.withColumn("cancellation_code", enriched.flight_number)
    found = {r.value: r.occurrences for r in qc.check_accepted_values(odd, carriers, mt.airport_delays(enriched)).where(
        "column_name = 'cancellation_code'").collect()}
    assert found == {n: 1 for n in ["1", "2", "3", "4", "5", "7", "8", "9", "10"]}
