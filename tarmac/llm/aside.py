"""Keeping a table's own columns apart from those that an operator works with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others together in a struct ``rest``, where no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*(others or [F.lit(0).alias("none")])).alias("rest"))


def restored(rows: DataFrame, docs: DataFrame, used: list[str], *added: str) -> DataFrame:
    """``rows`` of a table from ``set_aside`` with the columns of ``docs`` in their order, then those ``added``."""
    return rows.select(*[F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in docs.columns], *added)
