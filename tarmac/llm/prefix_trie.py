"""Trie of the beginnings that conversations share.

A node stands for a sequence of first turns and for all conversations that
begin with it.  Sums over subtrees are rolled up in bands of a fixed number of
levels: a node reports only to its ancestors within its band, so it is copied
a bounded number of times.  The band's topmost nodes then form a smaller tree
of the same kind, whose totals are rolled up likewise and handed on to the
band above.  Depth costs a logarithmic number of rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shared_dir

# Levels of a band.
BAND = 16
# Parents with more than this share of all nodes as children, fewer than 1,024, are joined by broadcast.
_HOT = 1024
_KEY = ["depth", "x", "y"]


@dataclass
class PrefixTrie:
    """``nodes``, one row each, and ``ends`` (conv_id, depth, x, y): the node at which each conversation ends.

    depth, x and y identify a node; the columns are described at ``build``.
    """

    nodes: DataFrame
    ends: DataFrame


def _carried(rows: DataFrame, **totals) -> DataFrame:
    """``rows`` with what each conversation's rows in earlier range partitions amount to; null if there are none.

    ``totals`` gives, by column name, the aggregate of a partition's rows and
    the one that sums up partitions.  Partitions follow each other in order,
    so each continues at most one conversation, and the broadcast has at most
    a row per partition.
    """
    order = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("part", "conv_id").agg(*[own.alias(n) for n, (own, _) in totals.items()]).select(
        "part", "conv_id", *[merge(n).over(order).alias(n) for n, (_, merge) in totals.items()])
    return rows.join(F.broadcast(before.where(F.col(next(iter(totals))).isNotNull())), ["part", "conv_id"], "left")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: (conv_id, depth, x, y, above, size).

    x and y together are a fingerprint of 128 bits of all turns so far, above that of all before this one.
    Rows are ordered over the whole table, so a conversation of any length is spread over tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"),
                        F.octet_length(text).cast("long").alias("size"))
    order = ["conv_id", F.asc_nulls_first("turn"), "a", "b"]
    rows = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("part", "conv_id")
    rows = _carried(rows, n=(F.count(F.lit(1)), F.sum)).withColumn(
        "depth", F.coalesce("n", F.lit(0)) + F.row_number().over(within.orderBy(*order[1:]))).drop("n")
    # A turn's hash depends on its place, so the exclusive or of all tells one sequence from another.
    rows = rows.select("part", "conv_id", "depth", "size", F.xxhash64("depth", "a", "b").alias("a"),
                       F.xxhash64("b", "depth", "a").alias("b"))
    upto = within.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _carried(rows, p=(F.bit_xor("a"), F.bit_xor), q=(F.bit_xor("b"), F.bit_xor))
    x, y = (F.coalesce(before, F.lit(0)).bitwiseXOR(F.bit_xor(own).over(upto)) for before, own in (("p", "a"), ("q", "b")))
    return rows.select("conv_id", "depth", x.alias("x"), y.alias("y"), "a", "b", "size").select(
        "conv_id", *_KEY, F.struct((F.col("depth") - 1).alias("depth"), F.col("x").bitwiseXOR(F.col("a")).alias("x"),
                                   F.col("y").bitwiseXOR(F.col("b")).alias("y")).alias("above"), "size")


def _roll_up(paths: DataFrame, nodes: DataFrame, values: list[str], band: int, step: int = 1) -> DataFrame:
    """Sums of ``values`` over the subtree of every node: (depth, x, y, *values).

    ``paths`` (conv_id, depth, x, y) holds the beginnings of all
    conversations, ``nodes`` (conv_id, depth, x, y, *values) one conversation
    for each node.  Depths are 1, 1 + ``step``, 1 + 2 * ``step`` and so on.
    """
    level = F.floor((F.col("depth") - 1) / step)
    own = paths.withColumns({"band": F.floor(level / band), "below": F.lit(False)})
    top = level % band == 0
    # The topmost node of a band also ends the path through the band above.
    both = own.unionByName(own.where(top & (level > 0)).withColumns({"band": F.col("band") - 1, "below": F.lit(True)}))
    upto = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.collect_list(F.when(~F.col("below"), F.struct(*_KEY))).over(upto)
    routes = both.withColumn("path", path).select("conv_id", "depth", "below", "path")

    def reported(rows: DataFrame, below: bool) -> DataFrame:
        up = rows.select("conv_id", "depth", *values).join(routes.where(F.col("below") == below), ["conv_id", "depth"])
        return up.select(*values, F.explode("path").alias("to")).groupBy("to").agg(
            *[F.sum(v).alias(v) for v in values]).select("to.*", *values)

    within = reported(nodes, False).checkpoint()
    if nodes.agg(F.max(level)).first()[0] < band:
        return within
    tops = nodes.where(top).drop(*values).join(within, _KEY).checkpoint()
    whole = _roll_up(paths.where(top), tops, values, band, step * band)
    from_below = reported(tops.where(level > 0).drop(*values).join(whole, _KEY), True)
    return within.unionByName(from_below).groupBy(*_KEY).agg(*[F.sum(v).alias(v) for v in values])


def _with_parents(nodes: DataFrame, children: DataFrame, count: int) -> DataFrame:
    """``nodes`` with the conversation of their parent, without sending all children of a node to one task."""
    parents = nodes.join(children, _KEY).select(F.struct(*_KEY).alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children").checkpoint()
    hot = F.broadcast(parents.where(F.col("n_children") > count / _HOT).drop("n_children"))
    return nodes.join(hot, "above").unionByName(
        nodes.join(hot, "above", "left_anti").join(parents.drop("n_children"), "above"))


def build(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> PrefixTrie:
    """Trie of ``turns`` (conv_id, turn, role, text), each conversation read in the order of ``turn``, null first.

    Node columns: depth, x, y; conv_id, its smallest conversation; size, bytes
    of its last text; n_convs, the conversations that begin with it;
    n_children; parent_conv_id, its parent's conv_id; and over its subtree,
    itself included, n_leaves and saved_bytes: what a cache of shared
    beginnings saves, the bytes of each last text for all conversations but one.
    The root has depth 0, no parent and no text.

    ``conversations`` (conv_id) may name conversations without turns, which
    end at the root.  Null roles and texts count as empty, rows without a
    conv_id are left out.  Turns with the same number, as in repeated rows,
    follow each other by a hash of their content.  Other columns are not read.
    Without any conversation there are no nodes.
    """
    shared_dir(turns.sparkSession)
    prefixes = _prefixes(turns.where("conv_id is not null")).checkpoint()
    at_root = [F.lit(0).cast("long").alias(c) for c in _KEY]
    reached = prefixes.select("conv_id", *_KEY)
    if conversations is not None:
        reached = reached.unionByName(conversations.where("conv_id is not null").select("conv_id", *at_root))
    ends = reached.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("node")).select("conv_id", "node.*").checkpoint()

    nodes = prefixes.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), F.count(F.lit(1)).alias("n_convs"),
                                        F.min("above").alias("above")).checkpoint()
    count = nodes.count()
    children = nodes.groupBy("above").agg(F.count(F.lit(1)).alias("n_children")).select("above.*", "n_children").checkpoint()
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *at_root, "conv_id", F.lit(0).cast("long").alias("size"), "n_convs",
        F.lit(None).cast(nodes.schema["above"].dataType).alias("above"))

    leaf = F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long")
    own = nodes.join(children, _KEY, "left").select("conv_id", *_KEY, leaf.alias("n_leaves"),
                                                    ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"))
    sums = ["n_leaves", "saved_bytes"]
    totals = _roll_up(prefixes.select("conv_id", *_KEY), own, sums, band) if count else own.select(*_KEY, *sums)
    # Everything hangs below the root, which is a leaf itself if no conversation has a turn.
    whole = totals.where("depth = 1").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sums]).select(
        *at_root, F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_bytes")

    known = _with_parents(nodes.unionByName(root), children, count).unionByName(
        root.withColumn("parent_conv_id", F.lit(None).cast(root.schema["conv_id"].dataType)))
    full = known.drop("above").join(children, _KEY, "left").join(totals.unionByName(whole), _KEY)
    return PrefixTrie(full.withColumn("n_children", F.coalesce("n_children", F.lit(0))), ends)
