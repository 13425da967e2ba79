"""How likely a scheduled flight is to leave late, learned from earlier flights."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import FLIGHT_IDENTITY
from tarmac.session import stored_model

# Slots for the hashed schedule features: about 700 values occur.
SLOTS = 1 << 13
# How strongly effects are drawn towards none: each has a normal prior with
# this inverse variance, so one seen in few flights stays small.
PRIOR = 10.0


def _schedule_features(flights: DataFrame) -> DataFrame:
    """``features``: what the schedule says of a flight, from its identifying columns alone."""
    named = flights.withColumns({
        "_hour": F.floor(F.col("scheduled_dep_time") / 100).cast("string"),
        "_month": F.month("flight_date").cast("string"),
        "_weekday": F.dayofweek("flight_date").cast("string"),
    })
    inputs = ["carrier_code", "origin_airport_code", "dest_airport_code", "_hour", "_month", "_weekday"]
    return FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=SLOTS).transform(named)


def delay_risk(flights: DataFrame) -> DataFrame:
    """Delay probability of every flight of the latest twelve months.

    ``flights`` has the identifying columns, ``is_delayed`` and
    ``is_cancelled``; cancelled and undated flights take no part.  The model
    is a logistic regression fitted to all earlier flights.  Without any, the
    result is empty.  ``flights`` is read several times, so pass a stored table.
    """
    flown = flights.where(~F.col("is_cancelled") & F.col("flight_date").isNotNull())
    start = F.add_months(F.trunc(F.max("flight_date"), "month"), -11)
    since = flown.agg(start.alias("since")).first()["since"]
    past = flown.where(F.col("flight_date") < F.lit(since))
    seen = past.count()
    if not seen:
        return flown.limit(0).select(*FLIGHT_IDENTITY, "is_delayed", F.lit(0.5).alias("delay_probability"))
    model = LogisticRegression(regParam=PRIOR / seen, standardization=False, maxIter=50).fit(
        _schedule_features(past).select("features", F.col("is_delayed").cast("double").alias("label")))
    scored = stored_model(flights.sparkSession, model).transform(_schedule_features(flown.where(F.col("flight_date") >= F.lit(since))))
    # One imagined flight of each outcome keeps the result off 0 and 1.
    likely = (vector_to_array("probability")[1] * seen + 1) / (seen + 2)
    return scored.select(*FLIGHT_IDENTITY, "is_delayed", likely.alias("delay_probability"))
