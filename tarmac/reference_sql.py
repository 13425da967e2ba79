"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Tests run these over the same tables, registered as views under their table
names, and compare with the Spark result.  Each constant is named for what it
computes.  Shared building blocks (staged and enriched flights) are common
table expressions composed into the per-query statements.
"""

from __future__ import annotations

# White space stripped from both ends of codes and names.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _r(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding of a double scaled by 10^digits, without -0.0."""
    scale = f"{10 ** digits}.0"
    return f"(round(({expr}) * {scale}) / {scale} + 0.0)"


def _pct(part: str, whole: str) -> str:
    return f"(CASE WHEN ({whole}) <> 0 THEN ({part})::DOUBLE / ({whole}) * 100.0 END)"


_TYPED_SELECT = f"""
    FlightDate AS flight_date,
    trim(Reporting_Airline, {_WS}) AS carrier_code,
    trim(Tail_Number, {_WS}) AS tail_number,
    CAST(Flight_Number_Reporting_Airline AS VARCHAR) AS flight_number,
    trim(Origin, {_WS}) AS origin_airport_code,
    trim(OriginCityName, {_WS}) AS origin_city,
    trim(OriginState, {_WS}) AS origin_state,
    trim(Dest, {_WS}) AS dest_airport_code,
    trim(DestCityName, {_WS}) AS dest_city,
    trim(DestState, {_WS}) AS dest_state,
    CRSDepTime AS scheduled_dep_time,
    DepTime AS actual_dep_time,
    DepDelay AS dep_delay_min,
    DepDelayMinutes AS dep_delay_min_abs,
    CRSArrTime AS scheduled_arr_time,
    ArrTime AS actual_arr_time,
    ArrDelay AS arr_delay_min,
    ArrDelayMinutes AS arr_delay_min_abs,
    coalesce(Cancelled = 1, false) AS is_cancelled,
    nullif(trim(CancellationCode, {_WS}), '') AS cancellation_code,
    CarrierDelay AS carrier_delay_min,
    WeatherDelay AS weather_delay_min,
    NASDelay AS nas_delay_min,
    SecurityDelay AS security_delay_min,
    LateAircraftDelay AS late_aircraft_delay_min,
    AirTime AS air_time_min,
    Distance AS distance_miles"""

_STAGED_COLS = """flight_date, carrier_code, tail_number, flight_number, origin_airport_code,
    origin_city, origin_state, dest_airport_code, dest_city, dest_state, scheduled_dep_time,
    actual_dep_time, dep_delay_min, dep_delay_min_abs, scheduled_arr_time, actual_arr_time,
    arr_delay_min, arr_delay_min_abs, is_cancelled, cancellation_code, carrier_delay_min,
    weather_delay_min, nas_delay_min, security_delay_min, late_aircraft_delay_min,
    air_time_min, distance_miles, is_delayed, delay_category"""

_TIEBREAK = """tail_number, origin_city, origin_state, dest_city, dest_state, actual_dep_time,
    dep_delay_min, dep_delay_min_abs, scheduled_arr_time, actual_arr_time, arr_delay_min,
    arr_delay_min_abs, is_cancelled, cancellation_code, carrier_delay_min, weather_delay_min,
    nas_delay_min, security_delay_min, late_aircraft_delay_min, air_time_min, distance_miles,
    is_delayed, delay_category"""

_TIEBREAK_ORDER = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in _TIEBREAK.split(","))

STAGED_CTE = f"""
typed AS (
  SELECT {_TYPED_SELECT},
    coalesce(DepDelay > 15, false) AS is_delayed,
    CASE WHEN DepDelay IS NULL OR DepDelay <= 0 THEN 'on_time'
         WHEN DepDelay <= 15 THEN 'minor'
         WHEN DepDelay <= 30 THEN 'moderate'
         WHEN DepDelay <= 60 THEN 'significant'
         WHEN DepDelay <= 120 THEN 'severe'
         ELSE 'extreme' END AS delay_category
  FROM ontime_rows
  WHERE Diverted = 0 OR Diverted IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY flight_date, carrier_code, flight_number, origin_airport_code,
                 dest_airport_code, scheduled_dep_time
    ORDER BY {_TIEBREAK_ORDER}) AS copy_no
  FROM typed
),
staged AS (
  SELECT {_STAGED_COLS} FROM ranked WHERE copy_no = 1
)"""

ENRICHED_CTE = STAGED_CTE + f""",
enriched AS (
  SELECT {", ".join("s." + c.strip() for c in _STAGED_COLS.split(","))},
    c.carrier_name, c.carrier_group,
    o.airport_name AS origin_airport_name, o.latitude AS origin_lat, o.longitude AS origin_lon,
    d.airport_name AS dest_airport_name, d.latitude AS dest_lat, d.longitude AS dest_lon
  FROM staged s
  LEFT JOIN carriers c ON s.carrier_code = c.carrier_code
  LEFT JOIN airports o ON s.origin_airport_code = o.airport_code
  LEFT JOIN airports d ON s.dest_airport_code = d.airport_code
)"""

STAGED_FLIGHTS_SQL = f"WITH {STAGED_CTE} SELECT * FROM staged"

ENRICHED_FLIGHTS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

_AIRLINE_CTE = ENRICHED_CTE + f""",
airline_base AS (
  SELECT date_trunc('month', flight_date)::DATE AS flight_month,
    carrier_code, carrier_name, carrier_group,
    count(*) AS total_flights,
    count(*) FILTER (WHERE is_cancelled) AS cancelled_flights,
    count(*) FILTER (WHERE is_delayed) AS delayed_flights,
    count(*) FILTER (WHERE NOT is_cancelled AND NOT is_delayed) AS on_time_flights,
    avg(CASE WHEN is_delayed THEN dep_delay_min END) AS mean_delay,
    sum(carrier_delay_min) AS s_carrier, sum(weather_delay_min) AS s_weather,
    sum(nas_delay_min) AS s_nas, sum(security_delay_min) AS s_security,
    sum(late_aircraft_delay_min) AS s_late
  FROM enriched
  GROUP BY ALL
),
airline AS (
  SELECT flight_month, carrier_code, carrier_name, carrier_group,
    total_flights, cancelled_flights, delayed_flights, on_time_flights,
    {_r(_pct("on_time_flights", "total_flights"), 1)} AS on_time_pct,
    {_r(_pct("cancelled_flights", "total_flights"), 2)} AS cancellation_pct,
    {_r("mean_delay", 1)} AS avg_delay_min_delayed,
    {_r("s_carrier", 0)} AS total_carrier_delay_min,
    {_r("s_weather", 0)} AS total_weather_delay_min,
    {_r("s_nas", 0)} AS total_nas_delay_min,
    {_r("s_security", 0)} AS total_security_delay_min,
    {_r("s_late", 0)} AS total_late_aircraft_delay_min
  FROM airline_base
),
airline_performance AS (
  SELECT *, {_r("on_time_pct - lag(on_time_pct) OVER (PARTITION BY carrier_code ORDER BY flight_month ASC NULLS FIRST)", 1)}
    AS on_time_pct_mom_change
  FROM airline
)"""

AIRLINE_PERFORMANCE_SQL = f"WITH {_AIRLINE_CTE} SELECT * FROM airline_performance"

_AIRPORT_CTE = ENRICHED_CTE + f""",
airport_base AS (
  SELECT date_trunc('month', flight_date)::DATE AS flight_month,
    origin_airport_code, origin_airport_name, origin_city, origin_state, origin_lat, origin_lon,
    count(*) AS total_departures,
    count(*) FILTER (WHERE is_delayed) AS delayed_departures,
    avg(CASE WHEN is_delayed THEN dep_delay_min END) AS mean_delay,
    sum(late_aircraft_delay_min) AS l, sum(carrier_delay_min) AS c,
    sum(weather_delay_min) AS w, sum(nas_delay_min) AS n
  FROM enriched
  GROUP BY ALL
),
airport_delays AS (
  SELECT flight_month, origin_airport_code, origin_airport_name, origin_city, origin_state,
    origin_lat, origin_lon, total_departures, delayed_departures,
    {_r(_pct("delayed_departures", "total_departures"), 1)} AS delay_rate_pct,
    {_r("mean_delay", 1)} AS avg_delay_min,
    CASE WHEN l IS NOT NULL AND c IS NOT NULL AND w IS NOT NULL AND n IS NOT NULL
              AND l >= c AND l >= w AND l >= n THEN 'Late aircraft'
         WHEN c IS NOT NULL AND w IS NOT NULL AND n IS NOT NULL AND c >= w AND c >= n THEN 'Carrier'
         WHEN w IS NOT NULL AND n IS NOT NULL AND w >= n THEN 'Weather'
         ELSE 'NAS / ATC' END AS dominant_delay_cause
  FROM airport_base
)"""

AIRPORT_DELAYS_SQL = f"WITH {_AIRPORT_CTE} SELECT * FROM airport_delays"

_CAUSES_CTE = ENRICHED_CTE + f""",
cause_base AS (
  SELECT date_trunc('month', flight_date)::DATE AS flight_month,
    {_r("sum(carrier_delay_min)", 0)} AS carrier_delay_min,
    {_r("sum(weather_delay_min)", 0)} AS weather_delay_min,
    {_r("sum(nas_delay_min)", 0)} AS nas_delay_min,
    {_r("sum(security_delay_min)", 0)} AS security_delay_min,
    {_r("sum(late_aircraft_delay_min)", 0)} AS late_aircraft_delay_min
  FROM enriched WHERE is_delayed
  GROUP BY 1
),
cause_total AS (
  SELECT *, carrier_delay_min + weather_delay_min + nas_delay_min + security_delay_min
            + late_aircraft_delay_min AS total_delay_min
  FROM cause_base
),
delay_causes AS (
  SELECT *,
    {_r(_pct("late_aircraft_delay_min", "total_delay_min"), 1)} AS late_aircraft_pct,
    {_r(_pct("carrier_delay_min", "total_delay_min"), 1)} AS carrier_pct,
    {_r(_pct("weather_delay_min", "total_delay_min"), 1)} AS weather_pct,
    {_r(_pct("nas_delay_min", "total_delay_min"), 1)} AS nas_pct
  FROM cause_total
)"""

DELAY_CAUSES_SQL = f"WITH {_CAUSES_CTE} SELECT * FROM delay_causes"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


_MONTH = "date_trunc('month', flight_date)::DATE"
_R = "FROM ontime_rows"

RAW_TABLE_SCAN_SQL = "SELECT * FROM ontime_rows"

EXCLUDE_DIVERTED_SQL = "SELECT * FROM ontime_rows WHERE Diverted = 0 OR Diverted IS NULL"

TYPED_PROJECTION_SQL = f"SELECT {_TYPED_SELECT} FROM ontime_rows"

STAR_PROJECTION_SQL = "SELECT *, date_trunc('month', FlightDate)::DATE AS flight_month FROM ontime_rows"

PERIOD_FORMAT_SQL = """
SELECT year, month, printf('year=%04d/month=%02d', year, month) AS partition_path
FROM (SELECT DISTINCT year, month FROM ontime_rows)"""

CAST_DATE_SQL = "SELECT DISTINCT FlightDate AS raw_date, FlightDate::DATE AS flight_date FROM ontime_rows"

CAST_STRING_SQL = """SELECT DISTINCT Flight_Number_Reporting_Airline AS raw_number,
  CAST(Flight_Number_Reporting_Airline AS VARCHAR) AS flight_number FROM ontime_rows"""

CAST_INT_SQL = """
SELECT raw_value, CAST(round(raw_value::DOUBLE) AS BIGINT) AS hhmm FROM (
  SELECT DISTINCT unnest([CRSDepTime, DepTime, CRSArrTime, ArrTime]) AS raw_value FROM ontime_rows)"""

CAST_FLOAT_SQL = """
SELECT raw_value, raw_value::DOUBLE AS measure FROM (
  SELECT DISTINCT unnest([DepDelay, DepDelayMinutes, ArrDelay, ArrDelayMinutes, CarrierDelay,
    WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, AirTime, Distance]) AS raw_value
  FROM ontime_rows)"""

TRIM_TEXT_SQL = f"""SELECT DISTINCT Reporting_Airline AS raw_value,
  trim(Reporting_Airline, {_WS}) AS trimmed FROM ontime_rows"""

NULL_IF_SQL = f"""SELECT DISTINCT CancellationCode AS raw_value,
  nullif(trim(CancellationCode, {_WS}), '') AS cancellation_code FROM ontime_rows"""

MONTH_TRUNC_SQL = """SELECT DISTINCT FlightDate AS flight_date,
  date_trunc('month', FlightDate)::DATE AS flight_month FROM ontime_rows"""

ROUND_HALF_AWAY_SQL = f"""
SELECT arr_delay, x, {_r("x", 0)} AS r0, {_r("x", 1)} AS r1, {_r("x", 2)} AS r2
FROM (SELECT DISTINCT ArrDelay AS arr_delay, ArrDelay / 8.0 AS x FROM ontime_rows WHERE ArrDelay IS NOT NULL)"""

ARITHMETIC_SQL = """
SELECT distance, air_time, CASE WHEN air_time <> 0 THEN distance / air_time * 60.0 END AS mph
FROM (SELECT DISTINCT Distance AS distance, AirTime AS air_time FROM ontime_rows)"""

CONDITIONAL_LOGIC_SQL = """
SELECT cancelled, diverted, (diverted IS NULL OR diverted = 0) AS kept,
  coalesce(cancelled = 1, false) AS is_cancelled
FROM (SELECT DISTINCT Cancelled AS cancelled, Diverted AS diverted FROM ontime_rows)"""

CANCELLED_FLAG_SQL = """SELECT DISTINCT Cancelled AS cancelled, coalesce(Cancelled = 1, false) AS is_cancelled
FROM ontime_rows"""

DELAYED_FLAG_SQL = """SELECT DISTINCT DepDelay AS dep_delay, coalesce(DepDelay > 15, false) AS is_delayed
FROM ontime_rows"""

DELAY_CATEGORY_SQL = """SELECT DISTINCT DepDelay AS dep_delay,
  CASE WHEN DepDelay IS NULL OR DepDelay <= 0 THEN 'on_time'
       WHEN DepDelay <= 15 THEN 'minor' WHEN DepDelay <= 30 THEN 'moderate'
       WHEN DepDelay <= 60 THEN 'significant' WHEN DepDelay <= 120 THEN 'severe'
       ELSE 'extreme' END AS delay_category
FROM ontime_rows"""

DELAYED_ONLY_SQL = _with(STAGED_CTE, "SELECT * FROM staged WHERE is_delayed")

_TYPED_NAMES = [c.strip() for c in _STAGED_COLS.split(",")][:27]
_IDENTITY = ["flight_date", "carrier_code", "flight_number", "origin_airport_code",
             "dest_airport_code", "scheduled_dep_time"]

DEDUP_FLIGHTS_SQL = "WITH " + STAGED_CTE + """,
versions AS (
  SELECT """ + ", ".join(_TYPED_NAMES) + """, count(*) AS n FROM typed GROUP BY ALL
)
SELECT """ + ", ".join(_IDENTITY) + """, sum(n)::BIGINT AS copies, count(*) AS versions,
  count(*) > 1 AS conflicting
FROM versions GROUP BY """ + ", ".join(_IDENTITY) + " HAVING sum(n) >= 2"

DEDUP_SUMMARY_SQL = "WITH " + STAGED_CTE + f""",
r AS (
  SELECT date_trunc('month', FlightDate)::DATE AS flight_month, count(*) AS raw_rows,
    count(*) FILTER (WHERE NOT (Diverted = 0 OR Diverted IS NULL)) AS diverted_rows
  FROM ontime_rows GROUP BY 1
),
s AS (SELECT {_MONTH} AS flight_month, count(*) AS staged_rows FROM staged GROUP BY 1)
SELECT r.flight_month, raw_rows, diverted_rows, coalesce(staged_rows, 0) AS staged_rows,
  raw_rows - diverted_rows - coalesce(staged_rows, 0) AS removed_duplicates
FROM r LEFT JOIN s ON r.flight_month IS NOT DISTINCT FROM s.flight_month"""

_STAGED_SELECT = ", ".join("s." + c.strip() for c in _STAGED_COLS.split(","))

CARRIER_LOOKUP_SQL = "WITH " + STAGED_CTE + f"""
SELECT {_STAGED_SELECT}, c.carrier_name, c.carrier_group
FROM staged s LEFT JOIN carriers c ON s.carrier_code = c.carrier_code"""

ORIGIN_AIRPORT_LOOKUP_SQL = "WITH " + STAGED_CTE + f"""
SELECT {_STAGED_SELECT}, a.airport_name AS origin_airport_name, a.latitude AS origin_lat,
  a.longitude AS origin_lon
FROM staged s LEFT JOIN airports a ON s.origin_airport_code = a.airport_code"""

DEST_AIRPORT_LOOKUP_SQL = "WITH " + STAGED_CTE + f"""
SELECT {_STAGED_SELECT}, a.airport_name AS dest_airport_name, a.latitude AS dest_lat,
  a.longitude AS dest_lon
FROM staged s LEFT JOIN airports a ON s.dest_airport_code = a.airport_code"""

MONTHLY_GROUP_SQL = "WITH " + ENRICHED_CTE + f"""
SELECT {_MONTH} AS flight_month, origin_airport_code, origin_airport_name, origin_city,
  origin_state, origin_lat, origin_lon, count(*) AS rows
FROM enriched GROUP BY ALL"""

FLIGHT_COUNT_SQL = "WITH " + STAGED_CTE + f"""
SELECT {_MONTH} AS flight_month, count(*) AS flights FROM staged GROUP BY 1"""

_COUNTS = """count(*) AS total,
    count(*) FILTER (WHERE is_cancelled) AS cancelled,
    count(*) FILTER (WHERE is_delayed) AS delayed,
    count(*) FILTER (WHERE NOT is_cancelled AND NOT is_delayed) AS on_time,
    count(*) FILTER (WHERE is_cancelled AND is_delayed) AS both"""

CONDITIONAL_COUNTS_SQL = "WITH " + STAGED_CTE + f"""
SELECT {_MONTH} AS flight_month, carrier_code, {_COUNTS}
FROM staged GROUP BY ALL"""

RATE_PCT_SQL = "WITH " + STAGED_CTE + f""",
c AS (SELECT {_MONTH} AS flight_month, carrier_code, {_COUNTS} FROM staged GROUP BY ALL)
SELECT flight_month, carrier_code,
  {_r(_pct("on_time", "total"), 1)} AS on_time_pct,
  {_r(_pct("cancelled", "total"), 2)} AS cancellation_pct,
  {_r(_pct("delayed", "total"), 1)} AS delay_rate_pct
FROM c"""

CONDITIONAL_AVG_SQL = "WITH " + STAGED_CTE + f"""
SELECT {_MONTH} AS flight_month, origin_airport_code,
  count(*) FILTER (WHERE is_delayed) AS delayed,
  {_r("avg(CASE WHEN is_delayed THEN dep_delay_min END)", 1)} AS avg_delay_min
FROM staged GROUP BY ALL"""

CAUSE_TOTALS_SQL = "WITH " + STAGED_CTE + f"""
SELECT {_MONTH} AS flight_month, carrier_code,
  {_r("sum(carrier_delay_min)", 0)} AS total_carrier_delay_min,
  {_r("sum(weather_delay_min)", 0)} AS total_weather_delay_min,
  {_r("sum(nas_delay_min)", 0)} AS total_nas_delay_min,
  {_r("sum(security_delay_min)", 0)} AS total_security_delay_min,
  {_r("sum(late_aircraft_delay_min)", 0)} AS total_late_aircraft_delay_min
FROM staged GROUP BY ALL"""

_DOMINANT = """CASE WHEN l IS NOT NULL AND c IS NOT NULL AND w IS NOT NULL AND n IS NOT NULL
              AND l >= c AND l >= w AND l >= n THEN 'Late aircraft'
         WHEN c IS NOT NULL AND w IS NOT NULL AND n IS NOT NULL AND c >= w AND c >= n THEN 'Carrier'
         WHEN w IS NOT NULL AND n IS NOT NULL AND w >= n THEN 'Weather'
         ELSE 'NAS / ATC' END"""

_LCWN = """sum(late_aircraft_delay_min) AS l, sum(carrier_delay_min) AS c,
    sum(weather_delay_min) AS w, sum(nas_delay_min) AS n"""

DOMINANT_CAUSE_SQL = "WITH " + STAGED_CTE + f""",
s AS (SELECT {_MONTH} AS flight_month, origin_airport_code, {_LCWN} FROM staged GROUP BY ALL)
SELECT flight_month, origin_airport_code, {_DOMINANT} AS dominant_delay_cause FROM s"""

GREATEST_STRICT_SQL = "WITH " + STAGED_CTE + f""",
s AS (SELECT origin_airport_code, {_LCWN} FROM staged GROUP BY ALL)
SELECT origin_airport_code,
  CASE WHEN l IS NOT NULL AND c IS NOT NULL AND w IS NOT NULL AND n IS NOT NULL
       THEN greatest(l, c, w, n) END AS greatest_sum
FROM s"""

_STAGED_CAUSES = _CAUSES_CTE.replace("FROM enriched WHERE is_delayed", "FROM staged WHERE is_delayed")

TOTAL_DELAY_SQL = _with(_STAGED_CAUSES, "SELECT flight_month, total_delay_min FROM delay_causes")

CAUSE_SHARES_SQL = _with(_STAGED_CAUSES, """SELECT flight_month, late_aircraft_pct, carrier_pct,
  weather_pct, nas_pct FROM delay_causes""")

MOM_CHANGE_SQL = "WITH " + STAGED_CTE + f""",
c AS (SELECT {_MONTH} AS flight_month, carrier_code, {_COUNTS} FROM staged GROUP BY ALL),
p AS (SELECT flight_month, carrier_code, {_r(_pct("on_time", "total"), 1)} AS on_time_pct FROM c)
SELECT *, {_r("on_time_pct - lag(on_time_pct) OVER (PARTITION BY carrier_code ORDER BY flight_month ASC NULLS FIRST)", 1)}
  AS on_time_pct_mom_change
FROM p"""

SORT_CAUSES_SQL = _with(_CAUSES_CTE, """SELECT *,
  row_number() OVER (ORDER BY flight_month ASC NULLS FIRST) AS position FROM delay_causes""")

EXECUTIVE_KPIS_SQL = "WITH " + ENRICHED_CTE + f""",
c AS (SELECT count(*) AS total_flights,
    count(*) FILTER (WHERE NOT is_cancelled AND NOT is_delayed) AS on_time,
    count(*) FILTER (WHERE is_cancelled) AS cancelled,
    avg(CASE WHEN is_delayed THEN dep_delay_min END) AS mean_delay
  FROM enriched)
SELECT total_flights, {_r(_pct("on_time", "total_flights"), 1)} AS on_time_pct,
  {_r("mean_delay", 1)} AS avg_delay_min,
  {_r(_pct("cancelled", "total_flights"), 2)} AS cancellation_pct
FROM c"""

ON_TIME_TREND_SQL = _with(_AIRLINE_CTE, """SELECT flight_month, carrier_code, carrier_name,
  carrier_group, on_time_pct FROM airline_performance""")

CARRIER_RANKING_SQL = "WITH " + ENRICHED_CTE + f""",
c AS (SELECT carrier_code, carrier_name, carrier_group, count(*) AS total_flights,
    count(*) FILTER (WHERE NOT is_cancelled AND NOT is_delayed) AS on_time_flights
  FROM enriched GROUP BY ALL),
p AS (SELECT *, {_r(_pct("on_time_flights", "total_flights"), 1)} AS on_time_pct FROM c)
SELECT *, CAST(rank() OVER (ORDER BY on_time_pct DESC NULLS LAST) AS INTEGER) AS rank FROM p"""

_CAUSE_LABELS = [("Carrier", "carrier"), ("Weather", "weather"), ("NAS / ATC", "nas"),
                 ("Security", "security"), ("Late aircraft", "late_aircraft")]

CAUSE_MIX_SQL = "WITH " + _CAUSES_CTE + """,
t AS (SELECT """ + ", ".join(f"sum({s}_delay_min) AS {s}" for _, s in _CAUSE_LABELS) + """ FROM delay_causes),
l AS (""" + " UNION ALL ".join(f"SELECT '{lab}' AS cause, {s} AS minutes FROM t" for lab, s in _CAUSE_LABELS) + """),
a AS (SELECT *, sum(minutes) OVER () AS all_minutes FROM l)
SELECT cause, minutes, """ + _r(_pct("minutes", "all_minutes"), 1) + """ AS share_pct FROM a"""

CARRIER_SCORECARD_SQL = "WITH " + _AIRLINE_CTE + """,
x AS (SELECT *, max(flight_month) OVER (PARTITION BY carrier_code) AS latest FROM airline_performance)
SELECT flight_month, carrier_code, carrier_name, carrier_group, total_flights, on_time_pct,
  cancellation_pct, avg_delay_min_delayed, on_time_pct_mom_change
FROM x WHERE flight_month IS NOT DISTINCT FROM latest"""

CARRIER_CAUSE_MINUTES_SQL = "WITH " + _AIRLINE_CTE + """
""" + " UNION ALL ".join(
    f"SELECT carrier_code, '{lab}' AS cause, sum(total_{s}_delay_min) AS minutes FROM airline_performance GROUP BY carrier_code"
    for lab, s in _CAUSE_LABELS)

AIRPORT_MAP_POINTS_SQL = "WITH " + _AIRPORT_CTE + f""",
m AS (SELECT origin_airport_code, origin_airport_name, origin_lat, origin_lon,
    sum(total_departures)::BIGINT AS total_departures, sum(delayed_departures)::BIGINT AS delayed_departures
  FROM airport_delays WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL GROUP BY ALL)
SELECT *, {_r(_pct("delayed_departures", "total_departures"), 1)} AS delay_rate_pct FROM m"""

WORST_AIRPORTS_SQL = "WITH " + ENRICHED_CTE + f""",
a AS (SELECT origin_airport_code, count(*) AS delayed_departures, avg(dep_delay_min) AS mean
  FROM enriched WHERE is_delayed AND origin_airport_code IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean DESC, origin_airport_code ASC) AS INTEGER) AS rank,
  origin_airport_code, delayed_departures, {_r("mean", 1)} AS avg_delay_min
FROM a ORDER BY mean DESC, origin_airport_code ASC LIMIT 10"""

AIRPORT_SUMMARY_SQL = "WITH " + ENRICHED_CTE + f""",
s AS (SELECT origin_airport_code, origin_airport_name, origin_city, origin_state,
    count(*) AS total_departures, count(*) FILTER (WHERE is_delayed) AS delayed_departures,
    avg(CASE WHEN is_delayed THEN dep_delay_min END) AS mean_delay, {_LCWN}
  FROM enriched GROUP BY ALL)
SELECT origin_airport_code, origin_airport_name, origin_city, origin_state, total_departures,
  delayed_departures, {_r(_pct("delayed_departures", "total_departures"), 1)} AS delay_rate_pct,
  {_r("mean_delay", 1)} AS avg_delay_min, {_DOMINANT} AS dominant_delay_cause
FROM s"""

SLICERS_SQL = "WITH " + _AIRPORT_CTE + """
SELECT * FROM airport_delays
WHERE origin_state IN (SELECT state FROM airports WHERE state IS NOT NULL)"""

ROWS_PER_MONTH_SQL = "SELECT year, month, count(*) AS rows FROM ontime_rows GROUP BY ALL"

LOAD_KPIS_SQL = "WITH " + ENRICHED_CTE + f""",
e AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT is_cancelled AND NOT is_delayed) AS ok FROM enriched)
SELECT (SELECT count(*) FROM (SELECT DISTINCT year, month FROM ontime_rows)) AS months_loaded,
  (SELECT count(*) FROM ontime_rows) AS total_rows,
  (SELECT {_r(_pct("ok", "n"), 1)} FROM e) AS on_time_pct,
  (SELECT max(end_date) FROM dag_runs WHERE state = 'success') AS last_updated"""

_PERIOD_CTE = """
opts AS (
  SELECT run_id, data_interval_start,
    CASE WHEN conf IS NOT NULL AND json_valid(conf) AND json_type(conf) = 'OBJECT'
         THEN json_extract_string(conf, '$.year') END AS y,
    CASE WHEN conf IS NOT NULL AND json_valid(conf) AND json_type(conf) = 'OBJECT'
         THEN json_extract_string(conf, '$.month') END AS m
  FROM dag_runs
),
periods AS (
  SELECT run_id,
    coalesce(regexp_full_match(y, '-?[0-9]+') AND regexp_full_match(m, '-?[0-9]+'), false) AS from_conf,
    (date_trunc('month', (data_interval_start AT TIME ZONE 'UTC')::DATE) - INTERVAL 1 MONTH)::DATE AS prev,
    y, m
  FROM opts
),
period_filter AS (
  SELECT run_id,
    CAST(CASE WHEN from_conf THEN CAST(y AS BIGINT) ELSE year(prev) END AS INTEGER) AS year,
    CAST(CASE WHEN from_conf THEN CAST(m AS BIGINT) ELSE month(prev) END AS INTEGER) AS month,
    CASE WHEN from_conf THEN 'conf' ELSE 'interval' END AS source
  FROM periods
),
period_valid AS (
  SELECT *, coalesce(month BETWEEN 1 AND 12, false) AS valid FROM period_filter
)"""

PERIOD_FILTER_SQL = "WITH " + _PERIOD_CTE + "\nSELECT * FROM period_valid"

LOAD_HISTORY_SQL = "WITH " + _PERIOD_CTE + r""",
attempts AS (SELECT DISTINCT run_id, task_id, try_number, state, log_text FROM task_runs
  WHERE state = 'success' AND task_id IN ('validate', 'load')),
lastok AS (
  SELECT run_id, task_id,
    CAST(nullif(replace(regexp_extract(log_text, '(\d{1,3}(?:,\d{3})+|\d+)', 1), ',', ''), '') AS BIGINT) AS n,
    row_number() OVER (PARTITION BY run_id, task_id ORDER BY try_number DESC) AS k
  FROM attempts
)
SELECT p.run_id, p.year, p.month, p.valid, d.state, d.end_date,
  v.n AS rows_validated, l.n AS rows_loaded
FROM period_valid p JOIN dag_runs d ON p.run_id = d.run_id
LEFT JOIN lastok v ON v.run_id = p.run_id AND v.task_id = 'validate' AND v.k = 1
LEFT JOIN lastok l ON l.run_id = p.run_id AND l.task_id = 'load' AND l.k = 1"""

CHECK_INPUT_PRESENT_SQL = "WITH " + _PERIOD_CTE + r""",
delivered AS (
  SELECT DISTINCT CAST(regexp_extract(path, 'ontime_([0-9]+)_([0-9]+)_([0-9]+)\.zip$', 1) AS INTEGER) AS year,
    CAST(regexp_extract(path, 'ontime_([0-9]+)_([0-9]+)_([0-9]+)\.zip$', 2) AS INTEGER) AS month
  FROM month_archives WHERE length > 0 AND regexp_matches(path, 'ontime_([0-9]+)_([1-9][0-9]*)_([0-9]+)\.zip$')
)
SELECT DISTINCT year, month FROM period_valid WHERE valid
EXCEPT SELECT year, month FROM delivered"""

_NOT_NULL_CHECKS = [
    ("staged_flights", "staged", ["flight_date", "carrier_code", "origin_airport_code", "dest_airport_code"]),
    ("airline_performance", "airline_performance", ["flight_month", "carrier_code"]),
    ("airport_delays", "airport_delays", ["origin_airport_code"]),
    ("delay_causes", "delay_causes", ["flight_month"]),
]

_ALL_MARTS_CTE = (_AIRLINE_CTE + _AIRPORT_CTE.replace(ENRICHED_CTE, "")
                  + _CAUSES_CTE.replace(ENRICHED_CTE, ""))

CHECK_NOT_NULL_SQL = "WITH " + _ALL_MARTS_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM {view}"
    for rel, view, cols in _NOT_NULL_CHECKS for col in cols)

MART_QUALITY_GATE_SQL = "WITH " + _ALL_MARTS_CTE + "\n" + " UNION ALL ".join(
    [f"SELECT 'not_null_{rel}_{col}' AS check_name, count(*) FILTER (WHERE {col} IS NULL) AS failures, "
     f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM {view}"
     for rel, view, cols in _NOT_NULL_CHECKS for col in cols]
    + ["SELECT 'unique_delay_causes_flight_month', count(*), count(*) = 0 FROM "
       "(SELECT flight_month FROM delay_causes WHERE flight_month IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"])

CHECK_UNIQUE_SQL = "WITH " + _CAUSES_CTE + """
SELECT 'delay_causes' AS relation, 'flight_month' AS column_name, strftime(flight_month, '%Y-%m-%d') AS value,
  count(*) AS occurrences FROM delay_causes WHERE flight_month IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'carriers', 'carrier_code', carrier_code, count(*) FROM carriers WHERE carrier_code IS NOT NULL
  GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'airports', 'airport_code', airport_code, count(*) FROM airports WHERE airport_code IS NOT NULL
  GROUP BY 3 HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = "WITH " + _AIRPORT_CTE + """
SELECT 'staged_flights' AS relation, 'delay_category' AS column_name, delay_category AS value,
  count(*) AS occurrences FROM staged
  WHERE delay_category NOT IN ('on_time', 'minor', 'moderate', 'significant', 'severe', 'extreme') GROUP BY 3
UNION ALL
SELECT 'staged_flights', 'cancellation_code', cancellation_code, count(*) FROM staged
  WHERE cancellation_code NOT IN ('A', 'B', 'C', 'D') GROUP BY 3
UNION ALL
SELECT 'carriers', 'carrier_group', carrier_group, count(*) FROM carriers
  WHERE carrier_group NOT IN ('Legacy', 'Low-cost', 'Ultra low-cost', 'Regional') GROUP BY 3
UNION ALL
SELECT 'airport_delays', 'dominant_delay_cause', dominant_delay_cause, count(*) FROM airport_delays
  WHERE dominant_delay_cause NOT IN ('Late aircraft', 'Carrier', 'Weather', 'NAS / ATC') GROUP BY 3"""

UNMATCHED_CODES_SQL = "WITH " + STAGED_CTE + """,
codes AS (
  SELECT 'carrier' AS role, carrier_code AS code FROM staged
  UNION ALL SELECT 'origin', origin_airport_code FROM staged
  UNION ALL SELECT 'dest', dest_airport_code FROM staged
)
SELECT role, code, count(*) AS flights FROM codes
WHERE code IS NOT NULL AND NOT (
  (role = 'carrier' AND code IN (SELECT carrier_code FROM carriers WHERE carrier_code IS NOT NULL))
  OR (role <> 'carrier' AND code IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)))
GROUP BY ALL"""

MART_RECONCILIATION_SQL = "WITH " + _AIRPORT_CTE + _AIRLINE_CTE.replace(ENRICHED_CTE, "") + f""",
s AS (SELECT {_MONTH} AS flight_month, count(*) AS staged_rows FROM staged GROUP BY 1),
e AS (SELECT {_MONTH} AS flight_month, count(*) AS enriched_rows FROM enriched GROUP BY 1),
a AS (SELECT flight_month, sum(total_flights)::BIGINT AS airline_total FROM airline_performance GROUP BY 1),
p AS (SELECT flight_month, sum(total_departures)::BIGINT AS airport_total FROM airport_delays GROUP BY 1)
SELECT s.flight_month, staged_rows, enriched_rows, airline_total, airport_total,
  coalesce(airline_total = enriched_rows AND airport_total = enriched_rows, false) AS agrees
FROM s
LEFT JOIN e ON s.flight_month IS NOT DISTINCT FROM e.flight_month
LEFT JOIN a ON s.flight_month IS NOT DISTINCT FROM a.flight_month
LEFT JOIN p ON s.flight_month IS NOT DISTINCT FROM p.flight_month"""

CARRIER_SLICER_SQL = "WITH " + _AIRLINE_CTE + """
SELECT * FROM airline_performance
WHERE carrier_code IN (SELECT carrier_code FROM carriers WHERE carrier_code IS NOT NULL)"""

LATE_ARRIVALS_SQL = """
SELECT date_trunc('month', FlightDate)::DATE AS flight_month,
  CAST((year * 12 + month) - (year(FlightDate) * 12 + month(FlightDate)) AS INTEGER) AS periods_late,
  count(*) AS rows
FROM ontime_rows GROUP BY ALL"""

CORRECTED_REPORTS_SQL = """WITH
typed_loads AS (
  SELECT """ + _TYPED_SELECT + """, year, month FROM ontime_rows WHERE Diverted = 0 OR Diverted IS NULL
),
versions AS (
  SELECT """ + ", ".join(_TYPED_NAMES) + """, count(*) AS copies, min(year * 100 + month) AS first_load
  FROM typed_loads GROUP BY ALL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY """ + ", ".join(_IDENTITY) + """) AS n_versions,
    row_number() OVER (PARTITION BY """ + ", ".join(_IDENTITY) + """ ORDER BY """ + ", ".join(
    f"{c} ASC NULLS LAST" for c in _TYPED_NAMES if c not in _IDENTITY) + """) AS version
  FROM versions
)
SELECT """ + ", ".join(_IDENTITY) + """, CAST(version AS INTEGER) AS version,
  CAST(first_load // 100 AS INTEGER) AS first_year, CAST(first_load % 100 AS INTEGER) AS first_month,
  copies, version = 1 AS kept
FROM ranked WHERE n_versions > 1"""

ROUTE_PERFORMANCE_SQL = "WITH " + STAGED_CTE + f""",
flown AS (
  SELECT origin_airport_code o, dest_airport_code d, arr_delay_min a,
    row_number() OVER (PARTITION BY origin_airport_code, dest_airport_code ORDER BY arr_delay_min) AS k,
    count(*) OVER (PARTITION BY origin_airport_code, dest_airport_code) AS n
  FROM staged WHERE NOT is_cancelled AND arr_delay_min IS NOT NULL
),
delays AS (
  SELECT o, d, {_r("avg(a)", 1)} AS mean, min(a) FILTER (WHERE k * 10 >= n * 5) AS p50, min(a) FILTER (WHERE k * 10 >= n * 9) AS p90
  FROM flown GROUP BY o, d
),
volume AS (
  SELECT origin_airport_code, dest_airport_code, count(*) AS total_flights,
    count(*) FILTER (WHERE is_cancelled) AS cancelled_flights
  FROM staged GROUP BY ALL
)
SELECT v.*, mean AS avg_arr_delay_min, p50 AS median_arr_delay_min, p90 AS p90_arr_delay_min
FROM volume v LEFT JOIN delays ON o IS NOT DISTINCT FROM origin_airport_code AND d IS NOT DISTINCT FROM dest_airport_code"""

CANCELLATION_REASONS_SQL = "WITH " + STAGED_CTE + f""",
counted AS (
  SELECT date_trunc('month', flight_date)::DATE AS flight_month, carrier_code,
    CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'National Air System'
      WHEN 'D' THEN 'Security' END AS reason,
    count(*) AS cancelled_flights
  FROM staged WHERE is_cancelled GROUP BY ALL
),
shared AS (SELECT *, sum(cancelled_flights) OVER (PARTITION BY flight_month, carrier_code) AS total FROM counted)
SELECT flight_month, carrier_code, reason, cancelled_flights,
  {_r(_pct("cancelled_flights", "total"), 1)} AS share_pct FROM shared"""

_ROTATION_CTE = STAGED_CTE.replace("FROM ontime_rows", "FROM rotation_rows") + """,
numbered AS (
  SELECT *, row_number() OVER w AS leg_number, lag(dest_airport_code) OVER w AS previous_dest,
    lag(arr_delay_min) OVER w AS previous_arr_delay_min
  FROM staged WHERE NOT is_cancelled AND flight_date IS NOT NULL AND tail_number <> ''
  WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY scheduled_dep_time NULLS LAST, carrier_code NULLS LAST,
    flight_number NULLS LAST, origin_airport_code NULLS LAST, dest_airport_code NULLS LAST)
),
linked AS (
  SELECT *, CASE WHEN leg_number > 1 THEN coalesce(previous_dest = origin_airport_code, false) END AS connected
  FROM numbered
)"""

TAIL_ROTATIONS_SQL = "WITH " + _ROTATION_CTE + """
SELECT tail_number, flight_date, leg_number, carrier_code, flight_number, origin_airport_code, dest_airport_code,
  scheduled_dep_time, dep_delay_min, arr_delay_min, late_aircraft_delay_min, previous_dest, previous_arr_delay_min,
  connected, CASE WHEN leg_number > 1 THEN coalesce(late_aircraft_delay_min, 0) > 0
    AND (NOT connected OR coalesce(previous_arr_delay_min, 0) <= 0) END AS swap_suspected
FROM linked"""

DELAY_PROPAGATION_SQL = "WITH " + _ROTATION_CTE + """,
marked AS (
  SELECT *, coalesce(late_aircraft_delay_min > 0 AND connected AND previous_arr_delay_min > 0, false) AS inherits,
    greatest(coalesce(late_aircraft_delay_min, 0), coalesce(carrier_delay_min, 0), coalesce(weather_delay_min, 0),
      coalesce(nas_delay_min, 0), coalesce(security_delay_min, 0)) AS most
  FROM linked
),
chained AS (
  SELECT r.tail_number, r.flight_date, r.leg_number AS root_leg, r.carrier_code, r.flight_number,
    r.origin_airport_code, r.arr_delay_min AS root_arr_delay_min,
    CASE WHEN r.most <= 0 THEN NULL WHEN r.late_aircraft_delay_min = r.most THEN 'Late aircraft'
      WHEN r.carrier_delay_min = r.most THEN 'Carrier' WHEN r.weather_delay_min = r.most THEN 'Weather'
      WHEN r.nas_delay_min = r.most THEN 'NAS / ATC' ELSE 'Security' END AS root_cause,
    l.late_aircraft_delay_min AS passed
  FROM marked l JOIN marked r ON r.tail_number = l.tail_number AND r.flight_date = l.flight_date
    AND r.leg_number = (SELECT max(m.leg_number) FROM marked m WHERE m.tail_number = l.tail_number
      AND m.flight_date = l.flight_date AND m.leg_number < l.leg_number AND NOT m.inherits)
  WHERE l.inherits
)
SELECT * EXCLUDE (passed), count(*) AS affected_legs, sum(passed) AS passed_on_min FROM chained GROUP BY ALL"""

_PUBLISHED_CTE = _AIRLINE_CTE.replace("FROM ontime_rows", """FROM (SELECT * FROM ontime_rows
    WHERE year * 12 + month <= year(FlightDate) * 12 + month(FlightDate))""")

MART_RESTATEMENTS_SQL = f"""WITH present AS (WITH {_AIRLINE_CTE} SELECT * FROM airline_performance),
published AS (WITH {_PUBLISHED_CTE} SELECT * FROM airline_performance)
SELECT c.flight_month, c.carrier_code, c.carrier_name, c.carrier_group,
  coalesce(p.total_flights, 0) AS published_flights, c.total_flights AS current_flights,
  p.on_time_pct AS published_on_time_pct, c.on_time_pct AS current_on_time_pct,
  {_r("c.on_time_pct - p.on_time_pct", 1)} AS on_time_pct_change
FROM present c LEFT JOIN published p ON c.flight_month = p.flight_month
  AND c.carrier_code IS NOT DISTINCT FROM p.carrier_code AND c.carrier_name IS NOT DISTINCT FROM p.carrier_name
  AND c.carrier_group IS NOT DISTINCT FROM p.carrier_group
WHERE c.flight_month IS NOT NULL AND (p.total_flights IS NULL OR p.total_flights <> c.total_flights
  OR p.cancelled_flights <> c.cancelled_flights OR p.delayed_flights <> c.delayed_flights
  OR p.on_time_flights <> c.on_time_flights)"""
