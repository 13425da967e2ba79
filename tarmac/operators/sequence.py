"""Numbering and ranking rows in a global order without a single-task window.

A window with an ORDER BY but no PARTITION BY sends every row to one task.
Instead, rows are numbered within groups of a leading sort key (a key of
bounded cardinality, such as the month), and each group is offset by the
number of rows in the groups before it.  Only the per-group counts - one row
per distinct leading key - are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.lookup import size_checked_broadcast
from tarmac.session import shared_dir


def _settled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder: the per-group counts and the
    numbered rows then read one stored copy instead of recomputing its
    lineage twice."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _order(name: str, descending: bool, nulls_last: bool) -> Column:
    c = F.col(name)
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def number_rows(df: DataFrame, lead: list[tuple[str, bool, bool]], rest: list[Column],
                name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following the order ``lead`` then ``rest``.

    ``lead`` lists (column, descending, nulls_last) of the leading sort keys;
    their distinct combinations must be few (months, codes).  ``rest`` orders
    rows within a leading group; rows tied on every key are numbered in any
    order.
    """
    lead_names = [c for c, _, _ in lead]
    df = _settled(df)
    counts = df.groupBy(*lead_names).agg(F.count(F.lit(1)).alias("_group_rows"))
    w_all = Window.orderBy(*[_order(c, d, n) for c, d, n in lead]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_lead_{i}") for i, c in enumerate(lead_names)],
        F.coalesce(F.sum("_group_rows").over(w_all), F.lit(0)).alias("_offset"))
    offsets = size_checked_broadcast(offsets)
    cond = None
    for i, c in enumerate(lead_names):
        term = df[c].eqNullSafe(offsets[f"_lead_{i}"])
        cond = term if cond is None else cond & term
    w_in = Window.partitionBy(*lead_names).orderBy(*rest) if rest else \
        Window.partitionBy(*lead_names).orderBy(F.lit(1))
    local = F.row_number().over(w_in)
    joined = df.join(offsets, cond, "inner")
    return joined.withColumn(name, (F.col("_offset") + local).cast("long")).drop(
        "_offset", *[f"_lead_{i}" for i in range(len(lead_names))])


def rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly greater ``value``.

    Ties share a rank.  Only one row per distinct value is ordered globally,
    so the value should have a small domain (a rounded percentage has at most
    1,001).  NULL values rank after every non-NULL value.
    """
    df = _settled(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(F.col(value).alias("_value"),
                          (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(name))
    ranks = size_checked_broadcast(ranks)
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "inner").drop("_value")
