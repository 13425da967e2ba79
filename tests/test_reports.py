"""Operational reports on a few made-up flights, worked out by hand."""

import datetime

from tests.helpers import flight, raw_frame

from tarmac.operators import reliability as rl
from tarmac.operators import rotations as ro
from tarmac.operators import staging as st
from tarmac.schemas import AIRPORTS_SCHEMA, CARRIERS_SCHEMA


def _staged(spark, rows):
    return st.staged_flights(raw_frame(spark, rows))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_route_performance(spark):
    delays = [-10.0, 0.0, 5.0, 30.0, None]
    rows = [flight("2023-05-01", "AA", n, "B1", 0.0, ArrDelay=d) for n, d in enumerate(delays)]
    rows += [flight("2023-05-01", "AA", 9, "B1", 0.0, cancelled=1.0, ArrDelay=500.0), flight("2023-05-01", "AA", 1, "C1", None, cancelled=1.0)]
    # Four of six legs arrived: mean 25 / 4 = 6.25; half of them by 0 minutes, nine tenths by 30.
    assert _rows(rl.route_performance(_staged(spark, rows)), "*") == [
        ("B1", "A1", 6, 1, 6.3, 0.0, 30.0), ("C1", "A1", 1, 1, None, None, None)]


def test_cancellation_reasons(spark):
    codes = ["A", "A", " B", "", "x"]
    rows = [flight("2023-05-0%d" % (n + 1), "AA", n, "B1", None, cancelled=1.0, CancellationCode=c) for n, c in enumerate(codes)]
    rows += [flight("2023-05-09", "AA", 9, "B1", 0.0, CancellationCode="A"), flight("2023-06-01", "AA", 1, "B1", None, cancelled=1.0, CancellationCode="D")]
    assert _rows(rl.cancellation_reasons(_staged(spark, rows)), "flight_month", "reason", "cancelled_flights", "share_pct") == [
        (datetime.date(2023, 5, 1), "Carrier", 2, 40.0), (datetime.date(2023, 5, 1), "Weather", 1, 20.0),
        (datetime.date(2023, 5, 1), None, 2, 40.0), (datetime.date(2023, 6, 1), "Security", 1, 100.0)]


def _aircraft_day():
    """B1-C1 late by weather, C1-D1 and D1-E1 late behind it, then a leg from elsewhere that also blames a late aircraft."""
    legs = [("B1", "C1", 600, 40.0, (0.0, 40.0, 0.0, 0.0, 0.0)), ("C1", "D1", 900, 25.0, (5.0, 0.0, 0.0, 0.0, 20.0)),
            ("D1", "E1", 1200, 18.0, (0.0, 0.0, 0.0, 0.0, 18.0)), ("X1", "B1", 1500, 16.0, (0.0, 0.0, 0.0, 0.0, 16.0))]
    return [flight("2023-05-01", "AA", n, o, late, Dest=d, CRSDepTime=at, ArrDelay=late, causes=causes, Tail_Number="N1")
            for n, (o, d, at, late, causes) in enumerate(legs)]


def test_tail_rotations(spark):
    rows = _aircraft_day() + [flight("2023-05-01", "AA", 7, "C1", None, cancelled=1.0, CRSDepTime=700, Tail_Number="N1"),
                              flight("2023-05-01", "AA", 8, "B1", 0.0, Tail_Number="")]
    assert _rows(ro.tail_rotations(_staged(spark, rows)), "leg_number", "previous_dest", "previous_arr_delay_min", "connected", "swap_suspected") == [
        (1, None, None, None, None), (2, "C1", 40.0, True, False), (3, "D1", 25.0, True, False), (4, "E1", 18.0, False, True)]


def test_delay_propagation(spark):
    assert _rows(ro.delay_propagation(_staged(spark, _aircraft_day())), "tail_number", "root_leg", "flight_number", "origin_airport_code",
                 "root_arr_delay_min", "root_cause", "affected_legs", "passed_on_min") == [("N1", 1, "0", "B1", 40.0, "Weather", 2, 38.0)]


def test_mart_restatements(spark):
    on_time, late = (dict(date="2023-05-01", carrier="AA", number=1, origin="B1", dep_delay=d) for d in (0.0, 50.0))
    rows = [flight(**late), flight(**on_time, month=6),  # corrected a month later; the smaller delay comes first
            flight("2023-05-02", "AA", 2, "B1", 0.0), flight("2023-05-02", "AA", 2, "B1", 0.0, month=7),  # loaded twice
            flight("2023-05-03", "AA", 3, "B1", 0.0, month=6),  # arrived late
            flight("2023-05-03", "BB", 3, "B1", 0.0), flight("2023-06-01", "AA", 1, "B1", 0.0, month=7),
            flight("2023-05-04", "AA", 4, "B1", 0.0, diverted=1.0, month=6)]
    carriers = spark.createDataFrame([("AA", "Alpha", "Legacy")], CARRIERS_SCHEMA)
    airports = spark.createDataFrame([], AIRPORTS_SCHEMA)
    may, june = datetime.date(2023, 5, 1), datetime.date(2023, 6, 1)
    assert _rows(rl.mart_restatements(raw_frame(spark, rows), carriers, airports), "*") == [
        (may, "AA", "Alpha", "Legacy", 2, 3, 50.0, 100.0, 50.0), (june, "AA", "Alpha", "Legacy", 0, 1, None, 100.0, None)]
