import datetime

import pytest
from pyspark.sql import functions as F

from tarmac import functions as fn


def test_dominant_cause_truth_table(spark):
    # (late, carrier, weather, nas) -> label, including the strict NULL rule.
    cases = [
        ((5.0, 5.0, 5.0, 5.0), "Late aircraft"),
        ((1.0, 5.0, 5.0, 5.0), "Carrier"),
        ((1.0, 2.0, 5.0, 5.0), "Weather"),
        ((1.0, 2.0, 3.0, 5.0), "NAS / ATC"),
        ((None, 9.0, 2.0, 1.0), "Carrier"),
        ((9.0, None, 2.0, 1.0), "Weather"),
        ((9.0, 1.0, None, 1.0), "NAS / ATC"),
        ((None, None, None, None), "NAS / ATC"),
        ((0.0, 0.0, 0.0, 0.0), "Late aircraft"),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "l double, c double, w double, n double")
    got = [r[0] for r in df.select(fn.dominant_cause("l", "c", "w", "n")).collect()]
    assert got == [label for _, label in cases]


def test_greatest_strict_is_null_when_any_argument_is(spark):
    df = spark.createDataFrame([(1.0, 3.0, 2.0), (None, 3.0, 2.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(fn.greatest_strict("a", "b", "c")).collect()] == [3.0, None]


@pytest.mark.parametrize("value,digits,expected", [
    (0.125, 2, 0.13), (-0.125, 2, -0.13), (2.5, 0, 3.0), (-2.5, 0, -3.0),
    (0.45, 1, 0.5), (1.005, 2, 1.0), (-0.04, 1, 0.0), (40.0, 1, 40.0),
])
def test_round_half_away(spark, value, digits, expected):
    got = spark.range(1).select(fn.round_half_away(F.lit(value), digits)).first()[0]
    assert got == expected
    assert str(got) != "-0.0"


def test_delay_category_bounds_are_inclusive(spark):
    values = [None, -3.0, 0.0, 1.0, 15.0, 16.0, 30.0, 31.0, 60.0, 61.0, 120.0, 121.0]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(fn.delay_category("d")).collect()]
    assert got == ["on_time", "on_time", "on_time", "minor", "minor", "moderate", "moderate",
                   "significant", "significant", "severe", "severe", "extreme"]


def test_flags(spark):
    df = spark.createDataFrame([(1.0, 16.0), (0.0, 15.0), (None, None), (2.0, 100.0)], "c double, d double")
    got = [tuple(r) for r in df.select(fn.cancelled_flag("c"), fn.delayed_flag("d")).collect()]
    assert got == [(True, True), (False, False), (False, False), (False, True)]


def test_trim_removes_tabs_and_line_breaks_only_at_the_ends(spark):
    df = spark.createDataFrame([("QK ",), (" QK",), ("QK\t",), ("\r\nQ K\n",), (None,)], "s string")
    got = [r[0] for r in df.select(fn.trim_ws("s")).collect()]
    assert got == ["QK", "QK", "QK", "Q K", None]
    twice = [r[0] for r in df.select(fn.trim_ws(fn.trim_ws("s"))).collect()]
    assert twice == got


def test_utc_date_ignores_session_zone(spark):
    ts = datetime.datetime(2023, 1, 1, 3, 0, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(fn.utc_date("t")).first()[0] == datetime.date(2023, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_whole_number_in_text(spark):
    df = spark.createDataFrame([("appended 618,375 rows to raw.flights",),
                                ("validation passed: 556,349 rows in ontime_2022_11.csv",),
                                ("no digits",), ("42 files",)], "t string")
    got = [r[0] for r in df.select(fn.whole_number_in_text("t")).collect()]
    assert got == [618375, 556349, None, 42]


def test_partition_path(spark):
    df = spark.createDataFrame([(2023, 5), (2019, 12)], "y int, m int")
    assert [r[0] for r in df.select(fn.partition_path("y", "m")).collect()] == \
        ["year=2023/month=05", "year=2019/month=12"]


def test_sizing_conf_scales_with_the_table():
    from tarmac.session import sizing_conf

    small = sizing_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    mid = sizing_conf(1 << 40, 800)
    assert int(mid["spark.sql.shuffle.partitions"]) == 2048
    huge = sizing_conf(100 << 40, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 204_800
    assert sizing_conf(100 << 40, 8000, max_partitions=50_000)["spark.sql.shuffle.partitions"] == "50000"


def test_round_half_away_matches_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(7)
    values = []
    for _ in range(3000):
        n = rng.randint(1, 5000)
        values.append(rng.randint(0, n) / n * 100)
    values += [rng.randint(-4000, 4000) / 8 for _ in range(1000)]
    values += [0.125, -0.125, 2.5, -2.5, 0.5, -0.5, 1.005, 2.675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", fn.round_half_away("x", 0).alias("r0"), fn.round_half_away("x", 1).alias("r1"),
                    fn.round_half_away("x", 2).alias("r2")).collect()

    def exact(x, digits):
        scaled = Decimal(x * 10 ** digits)
        whole = scaled.quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return float(whole) / 10 ** digits + 0.0

    for row in got:
        assert (row.r0, row.r1, row.r2) == (exact(row.x, 0), exact(row.x, 1), exact(row.x, 2)), row.x
