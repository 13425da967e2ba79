"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is narrowed down until the
mixture meets a target entropy or a limit on how often a small source repeats.
The weights are then realised as a training order: blocks that each hold every
source in the mixture's proportion, with a source's documents in another
random order each time it is gone through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.aside import restored, set_aside
from tarmac.operators.lookup import size_checked_broadcast
from tarmac.session import shared_dir

# A source's documents fall into this many cells by a hash of their id.  A
# cell is what moves as one, so weights are met to within one cell.
CELLS = 256
BLOCKS = 64
_SECTIONS = 16


def text_size(text: Column) -> Column:
    """Measure of a document's size: its UTF-8 bytes, and one for its end.

    Bytes are in proportion to tokens also where a language has no blanks.
    """
    return (F.octet_length(F.coalesce(text.cast("string"), F.lit(""))) + 1).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The exponent for ``sources`` (tokens): the mixture as near to equal shares as ``max_repeats`` allows.

    With ``min_entropy`` (in nats) instead, it is the largest exponent, the
    least change, whose mixture has that entropy.  If both are given, the
    limit on repeats prevails.  Every pass compares 16 exponents in one
    aggregation, so no list of sources reaches the driver.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def search(holds_above: bool, measure, limit: float) -> float:
        """Where the monotone ``measure`` crosses the limit; the result is on the side that keeps it."""
        low, high = 0.0, 1.0
        for _ in range(5):
            points = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
            row = sources.agg(*[measure(a).alias(f"m{i}") for i, a in enumerate(points)]).first()
            kept = [a for a, m in zip(points, row) if (m <= limit if holds_above else m >= limit)]
            if not kept:
                return 1.0 if holds_above else 0.0
            at = points.index(min(kept) if holds_above else max(kept))
            low, high = (points[max(at - 1, 0)], points[at]) if holds_above else (points[at], points[min(at + 1, _SECTIONS)])
        return high if holds_above else low

    def repeats(a: float) -> Column:
        return F.pow(F.max(share) / F.min(share), F.lit(1 - a))

    def entropy(a: float) -> Column:
        z = F.sum(F.pow(share, F.lit(a)))
        return F.log(z) - a * F.sum(F.pow(share, F.lit(a)) * F.log(share)) / z

    exponent = 0.0 if min_entropy is None else search(False, entropy, min_entropy)
    return exponent if max_repeats is None else max(exponent, search(True, repeats, max_repeats))


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None,
                budget: int | None = None, cells: int = CELLS, blocks: int = BLOCKS, seed: int = 7) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, source, ...) as often as the mixture draws them.

    Added columns: ``epoch`` (how often its source was gone through before),
    ``block`` and ``place``; a training run reads the blocks in order, and
    within a block the rows by place.  ``budget`` is the number of bytes to
    draw, with one more for each document.  By default it is the smallest that draws every document, so none is
    lost and the largest source occurs once.

    A null source is a source of its own.  Null texts count as empty.
    Repeated rows are drawn alike.  Existing columns with the added names are
    replaced, all others are kept.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    own = docs.drop("epoch", "block", "place")
    used = ["doc_id", "source", "text"]
    docs = set_aside(own, *used)
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    cell = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(cells)).cast("int")
    sizes = docs.select(key.alias("_source"), cell.alias("_cell"), text_size(F.col("text")).alias("n")).groupBy(
        "_source", "_cell").agg(F.sum("n").alias("tokens")).checkpoint()
    sources = sizes.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sources, max_repeats, min_entropy)

    size = F.col("tokens").cast("double")
    whole = sources.agg(F.sum(F.pow(size, F.lit(exponent))).alias("z"), F.max(size).alias("largest"))
    drawn = F.lit(float(budget)) * F.pow(size, F.lit(exponent)) / F.col("z") if budget is not None else \
        size * F.pow(F.col("largest") / size, F.lit(1 - exponent))
    quotas = sources.join(F.broadcast(whole), F.lit(True)).select("_source", drawn.alias("quota"), size.alias("size"))

    # A source's cells in the order in which its epochs go through them.
    order = Window.partitionBy("_source").orderBy("epoch", F.xxhash64("_cell", "epoch", F.lit(seed)), "_cell").rowsBetween(
        Window.unboundedPreceding, -1)
    last = F.ceil(F.round(F.col("quota") / F.col("size"), 9)).cast("int") - 1
    places = sizes.join(quotas, "_source").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)))))
    drawn = F.col("before") < F.col("quota") - 1e-6 * F.col("size")
    if budget is None:  # the first epoch is whole, however small its last cell
        drawn = (F.col("epoch") == 0) | drawn
    places = places.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0))).where(drawn).select(
        "_source", "_cell", "epoch", F.least(F.floor(F.col("before") / F.col("quota") * blocks), F.lit(blocks - 1)).cast("int").alias("block"))
    place = F.xxhash64("doc_id", "epoch", F.lit(seed))
    mixed = docs.withColumns({"_source": key, "_cell": cell}).join(
        size_checked_broadcast(places.checkpoint()), ["_source", "_cell"]).withColumn("place", place)
    return restored(mixed, own, used, "epoch", "block", "place")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` sorted by block and place across partitions.

    Rows that share a place, as those without an id do, follow each other by a
    hash of their text, so that they don't all fall to one task.
    """
    order = [F.col("block"), F.col("place"), F.xxhash64("text")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
