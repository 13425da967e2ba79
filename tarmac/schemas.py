"""Schemas, column lists and fixed vocabularies of the flight pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns every monthly on-time file must carry, in the order the
# raw table stores them, with the type each is loaded as.
RAW_FIELDS = [
    ("FlightDate", T.DateType()),
    ("Reporting_Airline", T.StringType()),
    ("Tail_Number", T.StringType()),
    ("Flight_Number_Reporting_Airline", T.LongType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("OriginState", T.StringType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("DestState", T.StringType()),
    ("CRSDepTime", T.LongType()),
    ("DepTime", T.LongType()),
    ("DepDelay", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("CRSArrTime", T.LongType()),
    ("ArrTime", T.LongType()),
    ("ArrDelay", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
    ("AirTime", T.DoubleType()),
    ("Distance", T.DoubleType()),
]
REQUIRED_COLUMNS = [name for name, _ in RAW_FIELDS]
PERIOD_FIELDS = [("year", T.IntegerType()), ("month", T.IntegerType())]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(n, t, True) for n, t in PERIOD_FIELDS])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

CARRIERS_SCHEMA = T.StructType([
    T.StructField("carrier_code", T.StringType(), True),
    T.StructField("carrier_name", T.StringType(), True),
    T.StructField("carrier_group", T.StringType(), True),
])
AIRPORTS_SCHEMA = T.StructType([
    T.StructField("airport_code", T.StringType(), True),
    T.StructField("airport_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])
ARCHIVES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])
DAG_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("dag_id", T.StringType(), True),
    T.StructField("run_type", T.StringType(), True),
    T.StructField("data_interval_start", T.TimestampType(), True),
    T.StructField("data_interval_end", T.TimestampType(), True),
    T.StructField("conf", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("queued_at", T.TimestampType(), True),
    T.StructField("start_date", T.TimestampType(), True),
    T.StructField("end_date", T.TimestampType(), True),
])
TASK_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("task_id", T.StringType(), True),
    T.StructField("try_number", T.IntegerType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("start_date", T.TimestampType(), True),
    T.StructField("end_date", T.TimestampType(), True),
    T.StructField("log_text", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "ontime_rows": RAW_SCHEMA,
    "rotation_rows": RAW_SCHEMA,
    "carriers": CARRIERS_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "month_archives": ARCHIVES_SCHEMA,
    "refresh_archives": ARCHIVES_SCHEMA,
    "dag_runs": DAG_RUNS_SCHEMA,
    "task_runs": TASK_RUNS_SCHEMA,
}

# Staged flight columns: (raw column, staged name, rule).  "trim" strips white
# space from both ends; "text" renders a number as decimal text; "keep" passes
# the typed value through.
STAGED_FROM_RAW = [
    ("FlightDate", "flight_date", "keep"),
    ("Reporting_Airline", "carrier_code", "trim"),
    ("Tail_Number", "tail_number", "trim"),
    ("Flight_Number_Reporting_Airline", "flight_number", "text"),
    ("Origin", "origin_airport_code", "trim"),
    ("OriginCityName", "origin_city", "trim"),
    ("OriginState", "origin_state", "trim"),
    ("Dest", "dest_airport_code", "trim"),
    ("DestCityName", "dest_city", "trim"),
    ("DestState", "dest_state", "trim"),
    ("CRSDepTime", "scheduled_dep_time", "keep"),
    ("DepTime", "actual_dep_time", "keep"),
    ("DepDelay", "dep_delay_min", "keep"),
    ("DepDelayMinutes", "dep_delay_min_abs", "keep"),
    ("CRSArrTime", "scheduled_arr_time", "keep"),
    ("ArrTime", "actual_arr_time", "keep"),
    ("ArrDelay", "arr_delay_min", "keep"),
    ("ArrDelayMinutes", "arr_delay_min_abs", "keep"),
    ("Cancelled", "is_cancelled", "flag"),
    ("CancellationCode", "cancellation_code", "code"),
    ("CarrierDelay", "carrier_delay_min", "keep"),
    ("WeatherDelay", "weather_delay_min", "keep"),
    ("NASDelay", "nas_delay_min", "keep"),
    ("SecurityDelay", "security_delay_min", "keep"),
    ("LateAircraftDelay", "late_aircraft_delay_min", "keep"),
    ("AirTime", "air_time_min", "keep"),
    ("Distance", "distance_miles", "keep"),
]
TYPED_COLUMNS = [staged for _, staged, _ in STAGED_FROM_RAW]
STAGED_COLUMNS = TYPED_COLUMNS + ["is_delayed", "delay_category"]

# The six columns that identify one reported flight.
FLIGHT_IDENTITY = [
    "flight_date", "carrier_code", "flight_number",
    "origin_airport_code", "dest_airport_code", "scheduled_dep_time",
]
# The other 23 staged columns, in staged order: the dedup tie-break.
DEDUP_TIEBREAK = [c for c in STAGED_COLUMNS if c not in FLIGHT_IDENTITY]

CARRIER_ATTRS = ["carrier_name", "carrier_group"]
ORIGIN_ATTRS = ["origin_airport_name", "origin_lat", "origin_lon"]
DEST_ATTRS = ["dest_airport_name", "dest_lat", "dest_lon"]
ENRICHED_COLUMNS = STAGED_COLUMNS + CARRIER_ATTRS + ORIGIN_ATTRS + DEST_ATTRS

# Delay causes: (label, staged column, short name used in mart column names).
CAUSES = [
    ("Carrier", "carrier_delay_min", "carrier"),
    ("Weather", "weather_delay_min", "weather"),
    ("NAS / ATC", "nas_delay_min", "nas"),
    ("Security", "security_delay_min", "security"),
    ("Late aircraft", "late_aircraft_delay_min", "late_aircraft"),
]

# Departure-delay bands: upper bound in minutes (inclusive) and label.
# NULL or at most 0 is on time; anything above the last bound is extreme.
DELAY_BANDS = [
    (0, "on_time"),
    (15, "minor"),
    (30, "moderate"),
    (60, "significant"),
    (120, "severe"),
]
DELAY_OVERFLOW_BAND = "extreme"
DELAY_THRESHOLD_MIN = 15

# Accepted values checked by the data-quality job.
DELAY_CATEGORIES = ["on_time", "minor", "moderate", "significant", "severe", "extreme"]
CANCELLATION_CODES = ["A", "B", "C", "D"]
CARRIER_GROUPS = ["Legacy", "Low-cost", "Ultra low-cost", "Regional"]
DOMINANT_CAUSES = ["Late aircraft", "Carrier", "Weather", "NAS / ATC"]

MIN_RECORDS_PER_FILE = 1000

AIRLINE_KEYS = ["flight_month", "carrier_code", "carrier_name", "carrier_group"]
AIRPORT_KEYS = ["flight_month", "origin_airport_code", "origin_airport_name",
                "origin_city", "origin_state", "origin_lat", "origin_lon"]
CAUSE_KEYS = ["flight_month"]

AIRLINE_COLUMNS = AIRLINE_KEYS + [
    "total_flights", "cancelled_flights", "delayed_flights", "on_time_flights",
    "on_time_pct", "cancellation_pct", "avg_delay_min_delayed",
    "total_carrier_delay_min", "total_weather_delay_min", "total_nas_delay_min",
    "total_security_delay_min", "total_late_aircraft_delay_min",
    "on_time_pct_mom_change",
]
AIRPORT_COLUMNS = AIRPORT_KEYS + [
    "total_departures", "delayed_departures", "delay_rate_pct", "avg_delay_min",
    "dominant_delay_cause",
]
CAUSE_COLUMNS = CAUSE_KEYS + [
    "carrier_delay_min", "weather_delay_min", "nas_delay_min", "security_delay_min",
    "late_aircraft_delay_min", "total_delay_min",
    "late_aircraft_pct", "carrier_pct", "weather_pct", "nas_pct",
]
