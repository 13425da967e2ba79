"""Exact search for the vectors of largest inner product, by distance to pivots.

One more component gives all indexed vectors the same length; the largest
inner products then belong to the smallest distances.  Every vector is keyed
by its nearest pivot and its distance to it, and stored in order of that key
in packs, each a ring around a pivot.  Queries are packed by the same key.  A
pack of queries first searches the rings nearest to its own distance, which
gives each query a score to beat.  By the triangle inequality that score
bounds how far from each pivot anything better can lie, so the search widens
to the rings within those bounds and stops there.  Which packs meet which
rings is settled on the bounds alone; vectors are sent only for pairs that
remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.lookup import size_checked_broadcast
from tarmac.session import shared_dir

PIVOTS = 16
# Vectors in a pack of the index, and in a pack of queries.
RING, QUERIES = 4096, 2048
# Packs of queries that meet one copy of a ring; a ring wanted by more is copied.
_PACKS_TOGETHER = 16
_EXACT = 2.0 ** 53
_NO_BOUND = -2**63


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down; without null vectors and those with a null or non-finite component."""
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows; in floating point where all sums are exact in it."""
    reach = np.sqrt((a.astype(float) ** 2).sum(1).max() * (b.astype(float) ** 2).sum(1).max())
    return np.rint(a.astype(float) @ b.T.astype(float)).astype(np.int64) if reach < _EXACT else a @ b.T


class _Pivots:
    """Pivots of every vector size, with the further component, and the largest squared length of an indexed vector."""

    def __init__(self, index: DataFrame, count: int) -> None:
        length = F.aggregate(F.transform("v", lambda c: c.cast("double") * c), F.lit(0.0), lambda a, b: a + b)
        self.top = {r[0]: r[1] for r in index.groupBy(F.size("v")).agg(F.max(length)).collect()}
        self.places = {}
        for dim, top in self.top.items():
            rows = index.where(F.size("v") == dim).orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).collect()
            x = np.array([r.v for r in rows], dtype=float)
            self.places[dim] = np.column_stack([x, np.sqrt(np.maximum(top - (x ** 2).sum(axis=1), 0))])

    def distances(self, x: np.ndarray, indexed: bool) -> np.ndarray:
        """Distance of each row to each pivot; a query's further component is 0."""
        dim = x.shape[1]
        rest = np.sqrt(np.maximum(self.top[dim] - (x ** 2).sum(axis=1), 0)) if indexed else np.zeros(len(x))
        return np.sqrt(np.column_stack([((x - p[:-1]) ** 2).sum(axis=1) + (rest - p[-1]) ** 2 for p in self.places[dim]]))

    def radius(self, q: np.ndarray, beat: np.ndarray) -> np.ndarray:
        """How far from each query a vector that reaches its score can lie; a little generous, as distances are rounded."""
        both = (q ** 2).sum(axis=1) + self.top[q.shape[1]]
        return np.where(beat == _NO_BOUND, np.inf, np.sqrt(np.maximum(both - 2 * beat.astype(float) + 1e-5 * (both + 1), 0)))


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _first_copies(index: DataFrame, k: int) -> DataFrame:
    """The index with only the ``k + 1`` smallest ids of equal vectors: ties go to them, and one may be the query's own."""
    place = F.dense_rank().over(Window.partitionBy(F.xxhash64("v"), "v").orderBy("vec_id"))
    return index.withColumn("place", place).where(F.col("place") <= k + 1).select("vec_id", "v")


def _keyed(vectors: DataFrame, pivots: _Pivots, indexed: bool) -> DataFrame:
    """(dim, pivot, far, vec_id, v): the nearest pivot of each vector and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            near, far = np.zeros(len(dims), "i4"), np.zeros(len(dims))
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                away = pivots.distances(_matrix(batch.column("v").take(pa.array(rows)), dim).astype(float), indexed)
                near[rows], far[rows] = away.argmin(axis=1), away.min(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("dim"), pa.array(near), pa.array(far), batch.column("vec_id"), batch.column("v")],
                                             ["dim", "pivot", "far", "vec_id", "v"])

    return vectors.select(F.size("v").alias("dim"), "vec_id", "v").mapInArrow(
        run, "dim int, pivot int, far double, vec_id bigint, v array<bigint>")


def _packed(keyed: DataFrame, most: int) -> DataFrame:
    """Rows in the order of their key, up to ``most`` of one pivot in a pack; stored, as packs are numbered by where they lie."""
    def pack(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(pieces).sort_by("vec_id").combine_chunks()
        dim, pivot, far = rows["dim"][0].as_py(), rows["pivot"][0].as_py(), rows["far"].to_numpy()
        whole = [_matrix(rows["v"].combine_chunks(), dim), rows["vec_id"].to_numpy(), rows["beat"].to_numpy()]
        vectors, ids, beat = (a.astype("<i8").tobytes() for a in whole)
        return pa.RecordBatch.from_pylist([{"dim": dim, "pivot": pivot, "low": far.min(), "high": far.max(),
                                            "ids": ids, "vectors": vectors, "beat": beat}], schema)

    schema = pa.schema([("dim", pa.int32()), ("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()),
                        ("ids", pa.binary()), ("vectors", pa.binary()), ("beat", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count, of = 0, None
        for batch in batches:
            keys = np.column_stack([batch.column("dim").to_numpy(), batch.column("pivot").to_numpy()])
            changes = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for start, end in pairwise([0, *changes.tolist(), len(keys)]):
                while start < end:
                    if held and (count == most or of != tuple(keys[start])):
                        yield pack(held)
                        held, count = [], 0
                    taken = min(end - start, most - count)
                    held.append(batch.slice(start, taken))
                    count, of, start = count + taken, tuple(keys[start]), start + taken
        if held:
            yield pack(held)

    ordered = keyed.repartitionByRange("dim", "pivot", "far", "vec_id").sortWithinPartitions("dim", "pivot", "far", "vec_id")
    packs = ordered.mapInArrow(run, "dim int, pivot int, low double, high double, ids binary, vectors binary, beat binary")
    return packs.withColumn("pack", F.monotonically_increasing_id()).checkpoint()


def _nearest_rings(rings: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(ring, pack): the rings at each query pack's own distance from its pivot, and the next ones until over ``k`` vectors are held."""
    marks = size_checked_broadcast(rings.select("dim", "pivot", F.col("pack").alias("ring"), F.col("low").alias("inner"),
                                                F.col("high").alias("outer"), (F.length("ids") / 8).alias("size")))
    gap = F.greatest(F.col("inner") - F.col("high"), F.col("low") - F.col("outer"), F.lit(0.0))
    nearer = Window.partitionBy("pack").orderBy("gap", "ring").rowsBetween(Window.unboundedPreceding, -1)
    pairs = asked.select("dim", "pivot", "low", "high", "pack").join(marks, ["dim", "pivot"]).select("ring", "pack", "size", gap.alias("gap"))
    return pairs.withColumn("held", F.coalesce(F.sum("size").over(nearer), F.lit(0))).where(
        (F.col("gap") == 0) | (F.col("held") <= k)).select("ring", "pack")


def _rings_within_reach(rings: DataFrame, asked: DataFrame, pivots: _Pivots) -> DataFrame:
    """(ring, pack): the rings that may hold a better vector for some query of the pack."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                q = np.frombuffer(r["vectors"], "<i8").reshape(-1, r["dim"]).astype(float)
                away, radius = pivots.distances(q, False), pivots.radius(q, np.frombuffer(r["beat"], "<i8"))[:, None]
                low, high = (away - radius).min(axis=0), (away + radius).max(axis=0)
                n = len(low)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["pack"]] * n, pa.int64()), pa.array([r["dim"]] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(low), pa.array(high)],
                    ["pack", "dim", "pivot", "from", "to"])

    reach = asked.select("pack", "dim", "vectors", "beat").mapInArrow(run, "pack bigint, dim int, pivot int, from double, to double")
    marks = size_checked_broadcast(rings.select("dim", "pivot", F.col("pack").alias("ring"), "low", "high"))
    return reach.join(marks, ["dim", "pivot"]).where((F.col("low") <= F.col("to")) & (F.col("high") >= F.col("from"))).select("ring", "pack")


def _searched(rings: DataFrame, asked: DataFrame, pairs: DataFrame, k: int, pivots: _Pivots) -> DataFrame:
    """(query_id, vec_id, score): the best ``k`` of every ring for every query of the packs paired with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                load = lambda name, *shape: np.frombuffer(r[name], "<i8").reshape(*shape)
                asked, q, beat = load("q_ids", -1), load("q_vectors", -1, r["dim"]), load("q_beat", -1)
                away = pivots.distances(q.astype(float), False)[:, r["pivot"]]
                able = np.maximum(r["low"] - away, away - r["high"]) <= pivots.radius(q.astype(float), beat)
                if not able.any():
                    continue
                asked, beat, ids = asked[able], beat[able], load("ids", -1)
                score = _products(q[able], load("vectors", -1, r["dim"]))
                out: list[tuple] = []
                for query, least, s in zip(asked, beat, score):
                    found = np.flatnonzero((s >= least) & (ids != query))
                    if len(found) > k:  # ids ascend, so a stable order settles ties
                        found = found[np.argsort(-s[found], kind="stable")[:k]]
                    out.append((np.full(len(found), query), ids[found], s[found]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    copies = pairs.groupBy("ring").agg(F.ceil(F.count("*") / _PACKS_TOGETHER).cast("int").alias("copies"))
    dealt = pairs.join(copies, "ring").select("ring", "pack", F.pmod(F.xxhash64("pack"), F.col("copies")).cast("int").alias("copy"))
    asking = dealt.join(asked.select("pack", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("beat").alias("q_beat")), "pack")
    held = rings.withColumnRenamed("pack", "ring").join(copies, "ring").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return held.join(asking, ["ring", "copy"]).select("dim", "pivot", "low", "high", "ids", "vectors", "q_ids", "q_vectors", "q_beat").mapInArrow(
        run, "query_id bigint, vec_id bigint, score bigint")


def top_products(index: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of ``index`` of largest inner product with each query.

    Both tables have (vec_id, v), with ``v`` a vector of whole numbers.  A
    query's own ``vec_id`` is left out, ties go to the smaller ``vec_id``, and
    a query with fewer than ``k`` candidates gets all.  Vectors are compared
    with those of the same number of components.  The result is exact; pivots,
    a few vectors chosen by a hash, only decide how much work it takes.  Either
    table being empty gives an empty result.
    """
    shared_dir(index.sparkSession)
    chosen = _Pivots(index, pivots)
    no_bound = F.lit(_NO_BOUND).cast("bigint")
    rings = _packed(_keyed(_first_copies(index, k), chosen, True).withColumn("beat", no_bound), RING)
    keyed = _keyed(queries.where(F.size("v").isin(list(chosen.top))), chosen, False)
    asked = _packed(keyed.withColumn("beat", no_bound), QUERIES)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = _searched(rings, asked, _nearest_rings(rings, asked, k), k, chosen)
    beat = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("beat"))
    bounded = _packed(keyed.join(beat, "vec_id", "left").select("dim", "pivot", "far", "vec_id", "v", F.coalesce("beat", no_bound).alias("beat")), QUERIES)
    found = _searched(rings, bounded, _rings_within_reach(rings, bounded, chosen), k, chosen)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
