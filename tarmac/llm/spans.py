"""Matches of patterns in text as rows with character positions, by SQL functions only."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.aside import restored, set_aside

# Characters of text kept on each side of a match.
BEFORE, AFTER = 32, 8


_SPAN = "struct<kind:string,i:int,value:string,gap:int,before:string,after:string>"


def _matches(text: Column, kind: str, pattern: str, signs: tuple[str, ...]) -> Column:
    """Leftmost matches that don't overlap, each with the length of the text since the last one."""
    def placed(found: Column) -> Column:
        return F.flatten(F.transform(F.array(F.split(text, pattern, -1)), lambda gaps: F.transform(found, lambda value, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), value.alias("value"), F.char_length(F.get(gaps, i)).alias("gap"),
            F.right(F.get(gaps, i), F.lit(BEFORE)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(AFTER)).alias("after")))))

    none = F.array().cast(f"array<{_SPAN}>")
    # The text is taken apart only where there is a match.
    found = F.flatten(F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
                                  lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none)))
    if not signs:
        return found
    return F.when(reduce(or_, [F.contains(text, F.lit(sign)) for sign in signs]), found).otherwise(none)


def matches(docs: DataFrame, patterns: dict[str, str], signs: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per match of each kind in ``docs`` (doc_id, text), and one without a kind per document.

    Columns: ``row`` (an own number for every input row, so repeated rows stay
    apart), doc_id, text_hash, kind, value, before, after, and the positions
    ``start`` and ``end`` (exclusive) in characters.  Null texts count as
    empty.  Patterns can't match the empty string.  ``signs`` may list strings
    of which every match of a kind has one; a text without them is not searched.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    found = F.concat(F.array(F.lit(None).cast(_SPAN)), *[
        _matches(F.col("text"), k, p, signs.get(k, ())) for k, p in patterns.items()])
    long = rows.select("row", "doc_id", F.xxhash64("text").alias("text_hash"), F.explode(found).alias("m")).select(
        "row", "doc_id", "text_hash", "m.*")
    upto = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.char_length("value")).over(upto)
    # Dealt by row alone, so that the grouping by row that follows needs no further shuffle.
    return long.repartition("row").withColumn("end", end).withColumn(
        "start", F.col("end") - F.char_length("value")).drop("i", "gap")


def listed(kinds: list[str], keep: Column | None = None) -> Column:
    """Aggregate: "kind:start:end" of the spans, comma-joined by start and then in the order of ``kinds``."""
    order = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    span = F.struct("start", order.alias("o"), "end", "kind")
    spans = F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull() & (F.lit(True) if keep is None else keep), span)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replace_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` (doc_id, text_hash, kind, start, end) replaced by their kind in brackets, such as ``[EMAIL]``.

    Where spans overlap, the stretch they cover is replaced once, by the kind
    of the first, or of the longest that starts there.  Documents without
    spans, null texts included, and all other columns are unchanged.
    """
    # Repeated rows have the same spans, which count once.
    found = spans.where("kind is not null").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set(F.struct("start", F.negative("end").alias("longest"), "end", "kind"))).alias("_spans"))
    text = F.col("text").cast("string")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_hash"))
    joined = set_aside(docs, "doc_id", "text").join(found, same, "left")
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate("_spans", state, lambda a, s: F.when(s["start"] < a["at"], F.struct(
        F.greatest(a["at"], s["end"]).alias("at"), a["parts"].alias("parts"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(a["parts"], F.array(
                F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("parts"))),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, (a["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return restored(joined.withColumn("text", F.coalesce(done, text)), docs, ["doc_id", "text"])
