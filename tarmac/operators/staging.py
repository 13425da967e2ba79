"""Raw flights to staged flights: filter, type, flag and deduplicate.

Order matters and follows the staging model: drop diverted rows, trim and
type, derive the delay flags, then keep one row per flight identity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import (
    cancelled_flag,
    delay_category,
    delayed_flag,
    kept_not_diverted,
    month_trunc,
    null_if_empty,
    number_text,
    trim_ws,
)
from tarmac.schemas import (
    DEDUP_TIEBREAK,
    DELAY_THRESHOLD_MIN,
    FLIGHT_IDENTITY,
    STAGED_COLUMNS,
    STAGED_FROM_RAW,
    TYPED_COLUMNS,
)


# Identities are counted in so many hash slots, and a slot of more rows than
# this is crowded: some identity in it may be too common for one task.
IDENTITY_SLOTS = 1 << 16
CROWDED_ROWS = 1_000_000
# About how many reports one task sorts by identity, some 300 MB of memory.
TASK_ROWS = 500_000
# Of a slot with more repeated identities than this, all identities count as
# repeated, so that the list of them stays small enough for every task.
SLOT_REPEATED = 200
# The delay flags follow from dep_delay_min, so they never break a tie.
REPORT_TIEBREAK = [c for c in DEDUP_TIEBREAK if c in TYPED_COLUMNS]


def _typed(raw_col: str, rule: str):
    c = F.col(raw_col)
    if rule == "trim":
        return trim_ws(c)
    if rule == "text":
        return number_text(c)
    if rule == "flag":
        return cancelled_flag(c)
    if rule == "code":
        return null_if_empty(trim_ws(c))
    return c


def typed_columns() -> list[Column]:
    """The 27 carried raw columns, renamed, trimmed and typed."""
    return [_typed(src, rule).alias(dst) for src, dst, rule in STAGED_FROM_RAW]


def typed_projection(raw: DataFrame) -> DataFrame:
    """Rename, trim and type the 27 carried raw columns; one row per raw row."""
    return raw.select(*typed_columns())


def exclude_diverted(raw: DataFrame) -> DataFrame:
    """Keep raw rows whose Diverted is 0 or NULL; all columns unchanged."""
    return raw.where(kept_not_diverted("Diverted"))


def add_delay_flags(typed: DataFrame, threshold: float = DELAY_THRESHOLD_MIN) -> DataFrame:
    """Derive is_delayed (departure delay above threshold) and the delay band."""
    return typed.withColumns({
        "is_delayed": delayed_flag("dep_delay_min", threshold),
        "delay_category": delay_category("dep_delay_min"),
    })


def _slot_sql(keys) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {IDENTITY_SLOTS})"


def wanted_partitions(rows: int, spark: SparkSession) -> list[int]:
    """Partitions for ``rows`` reports to be sorted in; none if the session's
    number is enough, as adaptive execution may then join small partitions."""
    wanted = -(-rows // TASK_ROWS)
    return [wanted] if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def per_identity(rows: DataFrame, work: Callable[[DataFrame], DataFrame], keys=FLIGHT_IDENTITY,
                 crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """``work(rows)``, for work that treats the rows of each identity on their own.

    Nearly all identities have few rows, so reducing them before the shuffle
    would sort whole map partitions, on disk if they are large, and save
    nothing.  Rows are therefore shuffled on the identity as they are, into
    enough partitions for the memory of a task not to grow with the table.
    Only the rows of crowded slots are left to ``work`` to reduce before its
    own shuffle, so that a very hot identity doesn't end up in one task.  Both
    are settled here, from one count of the rows.
    """
    slot = F.expr(_slot_sql(keys))
    counts = rows.groupBy(slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_rows"))
    total, crowded = counts.agg(F.sum("_rows"), F.collect_list(F.when(F.col("_rows") > crowded_rows, F.col("_slot")))).first()
    number = wanted_partitions(total or 0, rows.sparkSession)
    if not crowded:
        return work(rows.repartition(*number, *keys))
    found = slot.isin(crowded)
    return work(rows.where(~found).repartition(*number, *keys)).unionAll(work(rows.where(found)))


def dedup_flights(typed: DataFrame, keys=FLIGHT_IDENTITY, tiebreak=DEDUP_TIEBREAK,
                  crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Keep one row per identity: the copy sorting first by the tie-break
    columns (ascending, NULLs last).  NULL keys compare equal.

    Planned as one hash shuffle on the identity.  Of a very hot identity, a
    window group limit lets at most one row per map partition cross the
    network, see ``per_identity``.
    """
    order = [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)

    def first_copies(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")

    return per_identity(typed, first_copies, keys, crowded_rows)


def staged_flights(raw: DataFrame, threshold: float = DELAY_THRESHOLD_MIN) -> DataFrame:
    """Staged flights (29 columns): not diverted, typed, flagged, deduplicated."""
    kept = dedup_flights(typed_projection(exclude_diverted(raw)), tiebreak=REPORT_TIEBREAK)
    return add_delay_flags(kept, threshold).select(*STAGED_COLUMNS)


def _mark(keys) -> Column:
    """31 bits of an identity's hash that its slot leaves out."""
    return F.expr(f"CAST(pmod(shiftright(xxhash64({', '.join(keys)}), 16), {1 << 31}) AS INT)")


def repeated_identities(raw: DataFrame) -> DataFrame:
    """Hash slots with flights reported more than once, and the marks of these
    flights; the marks are NULL if a slot has too many to list."""
    marks = typed_projection(exclude_diverted(raw)).select(
        F.expr(_slot_sql(FLIGHT_IDENTITY)).alias("_slot"), _mark(FLIGHT_IDENTITY).alias("_mark"))

    def several(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_slot", "_mark").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)

    repeated = per_identity(marks, several, ["_slot", "_mark"])
    return repeated.groupBy("_slot").agg(
        F.when(F.count(F.lit(1)) <= SLOT_REPEATED, F.collect_list("_mark")).alias("_marks"))


def staged_apart(raw: DataFrame, repeated: DataFrame, threshold: float = DELAY_THRESHOLD_MIN) -> DataFrame:
    """``staged_flights`` for work that reduces them at once, such as the marts.

    Flights reported once stay where they are read; only those that ``repeated``
    (the stored ``repeated_identities`` of ``raw``) may name are shuffled and
    deduplicated.  This reads the raw table more often, but hardly moves it.
    """
    typed = typed_projection(exclude_diverted(raw))
    marked = typed.join(F.broadcast(repeated), F.expr(_slot_sql(FLIGHT_IDENTITY)) == F.col("_slot"), "left")
    several = F.coalesce(F.array_contains("_marks", _mark(FLIGHT_IDENTITY)), F.col("_slot").isNotNull())
    kept = marked.where(~several).select(*TYPED_COLUMNS).unionAll(
        dedup_flights(marked.where(several).select(*TYPED_COLUMNS), tiebreak=REPORT_TIEBREAK))
    return add_delay_flags(kept, threshold).select(*STAGED_COLUMNS)


def duplicate_profile(raw: DataFrame, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Flight identities reported more than once, with how many copies and
    how many distinct versions (over the 27 typed columns) they have.

    Copies are counted per version first, and versions per identity after
    that.  A very hot identity (see ``per_identity``) begins both counts before
    their shuffle: it sends one row per version and task, and then one row per task.
    """
    typed = typed_projection(exclude_diverted(raw))
    version = F.struct(*[F.col(c) for c in TYPED_COLUMNS if c not in FLIGHT_IDENTITY])

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*FLIGHT_IDENTITY).agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"))

    return (per_identity(typed, counted, crowded_rows=crowded_rows)
            .where(F.col("copies") >= 2)
            .withColumn("conflicting", F.col("versions") > 1)
            .select(*FLIGHT_IDENTITY, "copies", "versions", "conflicting"))


def corrected_reports(raw: DataFrame, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Every version of each flight identity reported in more than one version.

    A version is a distinct row over the 27 typed columns (load period not
    compared).  Versions are numbered within their identity in the order
    staging uses to pick its survivor, so version 1 is the copy staged
    flights keep (``kept``); ``copies`` counts its rows and ``first_year``,
    ``first_month`` give the earliest load period it arrived in.
    """
    typed = exclude_diverted(raw).select(*typed_columns(), "year", "month")
    others = [c for c in TYPED_COLUMNS if c not in FLIGHT_IDENTITY]
    w_all = Window.partitionBy(*FLIGHT_IDENTITY)
    order = [F.col(c).asc_nulls_last() for c in DEDUP_TIEBREAK if c in others]

    def ranked(rows: DataFrame) -> DataFrame:
        versions = rows.groupBy(*FLIGHT_IDENTITY, *others).agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("year", "month")).alias("_first"))
        return (versions.withColumn("_versions", F.count(F.lit(1)).over(w_all))
                .where(F.col("_versions") > 1)
                .withColumn("version", F.row_number().over(w_all.orderBy(*order))))

    return per_identity(typed, ranked, crowded_rows=crowded_rows).select(*FLIGHT_IDENTITY, F.col("version").cast("int").alias("version"),
                         F.col("_first.year").alias("first_year"), F.col("_first.month").alias("first_month"),
                         "copies", (F.col("version") == 1).alias("kept"))


def dedup_summary(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Per flight month: raw rows, diverted rows dropped, staged rows and the
    duplicate copies staging removed.  The load period plays no part."""
    raw_counts = (raw.groupBy(month_trunc("FlightDate").alias("flight_month"))
                  .agg(F.count(F.lit(1)).alias("raw_rows"),
                       F.count_if(~kept_not_diverted("Diverted")).alias("diverted_rows")))
    staged_counts = (staged.groupBy(month_trunc("flight_date").alias("flight_month"))
                     .agg(F.count(F.lit(1)).alias("staged_rows")))
    joined = raw_counts.join(staged_counts, raw_counts.flight_month.eqNullSafe(staged_counts.flight_month), "left")
    return joined.select(
        raw_counts.flight_month,
        "raw_rows", "diverted_rows",
        F.coalesce(F.col("staged_rows"), F.lit(0)).alias("staged_rows"),
        (F.col("raw_rows") - F.col("diverted_rows") - F.coalesce(F.col("staged_rows"), F.lit(0)))
        .alias("removed_duplicates"),
    )


_SQL_WS = r"' \t\n\r' || char(11) || char(12)"


def _sql_typed(raw_col: str, rule: str) -> str:
    c = f"`{raw_col}`"
    if rule == "trim":
        return f"btrim({c}, {_SQL_WS})"
    if rule == "text":
        return f"CAST(CAST({c} AS BIGINT) AS STRING)"
    if rule == "flag":
        return f"({c} <=> 1.0D)"
    if rule == "code":
        return f"nullif(btrim({c}, {_SQL_WS}), '')"
    return c


def staging_sql(source: str, threshold: float = DELAY_THRESHOLD_MIN, partitions: list[int] | None = None) -> str:
    """Spark SQL text of ``staged_flights`` over the relation ``source``.

    A view defined by this text is analyzed again on every read, so a view
    over a folder of raw files sees files appended after it was created.
    Built from the same column rules as the DataFrame version.  ``partitions``
    is what ``wanted_partitions`` gives for the present size of ``source``.
    """
    from tarmac.schemas import DELAY_BANDS, DELAY_OVERFLOW_BAND

    typed = ",\n  ".join(f"{_sql_typed(src, rule)} AS {dst}" for src, dst, rule in STAGED_FROM_RAW)
    bands = " ".join(f"WHEN dep_delay_min <= {float(bound)}D THEN '{label}'" for bound, label in DELAY_BANDS)
    category = (f"CASE WHEN dep_delay_min IS NULL THEN '{DELAY_BANDS[0][1]}' {bands} "
                f"ELSE '{DELAY_OVERFLOW_BAND}' END")
    order = ", ".join(f"{c} ASC NULLS LAST" for c in REPORT_TIEBREAK)
    keys = ", ".join(FLIGHT_IDENTITY)

    def first_copies(join: str, hint: str = "") -> str:
        return f"""SELECT {", ".join(TYPED_COLUMNS)},
  coalesce(dep_delay_min > {float(threshold)}D, false) AS is_delayed, {category} AS delay_category FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _copy
  FROM (SELECT /*+ BROADCAST(crowded){hint} */ typed.* FROM typed {join} JOIN crowded ON {_slot_sql(FLIGHT_IDENTITY)} = _crowded)
) WHERE _copy = 1"""

    return f"""
WITH typed AS (
  SELECT {typed}
  FROM {source}
  WHERE Diverted IS NULL OR Diverted = 0.0D
), crowded AS (
  SELECT {_slot_sql(FLIGHT_IDENTITY)} AS _crowded FROM typed GROUP BY 1 HAVING count(*) > {CROWDED_ROWS}
)
{first_copies("LEFT ANTI", f", REPARTITION({', '.join([*map(str, partitions or []), keys])})")}
UNION ALL
{first_copies("LEFT SEMI")}"""
