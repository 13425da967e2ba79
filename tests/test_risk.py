"""Delay probabilities of scheduled flights."""

import datetime
import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tarmac.operators.risk import delay_risk
from tarmac.queries import delay_risk as risk_of_tables

SCHEMA = ("flight_date date, carrier_code string, flight_number string, origin_airport_code string, "
          "dest_airport_code string, scheduled_dep_time bigint, is_cancelled boolean, is_delayed boolean")


def test_probabilities_beat_the_past_share(spark, sf01):
    rows = risk_of_tables(spark, sf01).select("flight_date", "is_delayed", "delay_probability").collect()
    assert len(rows) > 5000 and all(0 < r.delay_probability < 1 for r in rows)
    first = min(r.flight_date for r in rows)
    past = spark.read.parquet(f"{sf01}/ontime_rows.parquet").where(f"FlightDate < '{first}' and Cancelled = 0").selectExpr(
        "avg(if(DepDelay > 15, 1, 0))").first()[0]

    def loss(likely):
        return -sum(math.log(p if r.is_delayed else 1 - p) for r, p in zip(rows, likely)) / len(rows)

    assert loss([r.delay_probability for r in rows]) < loss([past] * len(rows))


def test_odd_histories(spark):
    old, new = datetime.date(2020, 1, 5), datetime.date(2023, 1, 5)
    row = lambda day, cancelled=False: (day, None, "1", "AAA", "BBB", None, cancelled, False)
    assert delay_risk(spark.createDataFrame([], SCHEMA)).count() == 0
    assert delay_risk(spark.createDataFrame([row(new), row(None)], SCHEMA)).count() == 0
    only_punctual = delay_risk(spark.createDataFrame([row(old)] * 3 + [row(new), row(new, True)], SCHEMA)).collect()
    assert len(only_punctual) == 1 and 0 < only_punctual[0].delay_probability < 0.5


def test_flights_are_scored_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    day = lambda year: (datetime.date(year, 1, 5), "QK", "1", "AAA", "BBB", 900, False, year == 2020)
    flights = spark.createDataFrame([day(2020), day(2021), day(2023)], SCHEMA)
    assert [r.flight_date.year for r in delay_risk(flights).collect()] == [2023]
