"""Dimension lookups: left equi-joins that keep unmatched flights.

A dimension is broadcast only after its row count has been checked against
a bound; above the bound the join falls back to a shuffle join, where
adaptive execution splits the partitions of hot codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import CARRIER_ATTRS, DEST_ATTRS, ENRICHED_COLUMNS, ORIGIN_ATTRS, STAGED_COLUMNS

# Largest dimension (in rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows (reads at most one more)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def size_checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           attrs: dict[str, str], max_rows: int = MAX_BROADCAST_ROWS,
           broadcast: bool | None = None) -> DataFrame:
    """Attach ``attrs`` (dimension column -> output name) of every dimension
    row whose key equals the fact's key exactly.  No match leaves one row
    with NULL attributes; k matches give k rows; a NULL key matches nothing.

    ``broadcast`` passes a size check already made for ``dim``; by default
    the dimension's rows are counted here.
    """
    side = dim.select(F.col(dim_key).alias("_dim_key"),
                      *[F.col(src).alias(dst) for src, dst in attrs.items()])
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_rows)
    if broadcast:
        side = F.broadcast(side)
    joined = facts.join(side, facts[fact_key] == side["_dim_key"], "left")
    return joined.drop("_dim_key")


def carrier_names(rows: DataFrame, carriers: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``rows`` with the name and group of their carrier_code."""
    return lookup(rows, carriers, "carrier_code", "carrier_code",
                  {"carrier_name": "carrier_name", "carrier_group": "carrier_group"}, max_rows)


def carrier_lookup(staged: DataFrame, carriers: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    out = carrier_names(staged, carriers, max_rows)
    return out.select(*STAGED_COLUMNS, *CARRIER_ATTRS)


def origin_airport_lookup(staged: DataFrame, airports: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    out = lookup(staged, airports, "origin_airport_code", "airport_code",
                 {"airport_name": "origin_airport_name", "latitude": "origin_lat",
                  "longitude": "origin_lon"}, max_rows)
    return out.select(*STAGED_COLUMNS, *ORIGIN_ATTRS)


def dest_airport_lookup(staged: DataFrame, airports: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    out = lookup(staged, airports, "dest_airport_code", "airport_code",
                 {"airport_name": "dest_airport_name", "latitude": "dest_lat",
                  "longitude": "dest_lon"}, max_rows)
    return out.select(*STAGED_COLUMNS, *DEST_ATTRS)


def enriched_flights(staged: DataFrame, carriers: DataFrame, airports: DataFrame,
                     max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Staged flights with carrier, origin and destination attributes (37 columns,
    less those that ``staged`` was stored without).

    Each dimension is size-checked once; the airport dimension serves both roles.
    """
    small_airports = fits_broadcast(airports, max_rows)
    out = lookup(staged, carriers, "carrier_code", "carrier_code",
                 {"carrier_name": "carrier_name", "carrier_group": "carrier_group"}, max_rows)
    out = lookup(out, airports, "origin_airport_code", "airport_code",
                 {"airport_name": "origin_airport_name", "latitude": "origin_lat",
                  "longitude": "origin_lon"}, max_rows, small_airports)
    out = lookup(out, airports, "dest_airport_code", "airport_code",
                 {"airport_name": "dest_airport_name", "latitude": "dest_lat",
                  "longitude": "dest_lon"}, max_rows, small_airports)
    return out.select(*[c for c in ENRICHED_COLUMNS if c in out.columns])
