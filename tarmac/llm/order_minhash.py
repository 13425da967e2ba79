"""Document fingerprints that feel edits and moved text: order MinHash.

A text's k-mers are runs of words, numbered where they recur.  Each number of
the signature selects the k-mers of smallest hash from two classes of hashes,
puts the selected ones into the order in which the text has them and hashes
the tuple.  Unlike a set of k-mers, two texts with the same passages in
another order differ.

Everything is built from array functions, which run in the JVM.  One sort per
text serves all numbers: the leading bits of a hash name its class, so the
smallest of each class come first in its stretch of the sorted hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shared_dir

# Words of a k-mer.
KMER = 2
# 2^5 numbers in a signature, each from the two classes that share their leading bits.
_NUMBER_BITS = 5
# A k-mer is one bigint: the upper bits are its hash, the lower its place in
# the text.  An array has fewer bigints than that many places.
_PLACE_BITS = 28
_LAST_PLACE = (1 << _PLACE_BITS) - 1
# Characters of scripts that put no blanks between words: Thai, Lao, Burmese,
# Khmer, kana and Chinese characters.  Each counts as a word.
_UNSPACED = "[\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u4DBF\\u4E00-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}]"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_LAST_PLACE)).bitwiseOR(place)


def _starts(items: Column, same: int) -> Column:
    """Indexes at which the leading bits of the sorted ``items`` change; ``same`` low bits are ignored."""
    at = lambda i: F.shiftright(F.get(items, i), same)
    return F.filter(F.sequence(F.lit(0), F.size(items) - 1), lambda i: (i == 0) | (at(i) != at(i - 1)))


def _firsts(items: Column) -> Column:
    """The smallest of each class in the sorted ``items``."""
    bits = 63 - _NUMBER_BITS
    return F.filter(items, lambda x, i: (i == 0) | (F.shiftright(x, bits) != F.shiftright(F.get(items, i - 1), bits)))


def _numbered_repeats(again: Column) -> Column:
    """Second and later occurrences, hashed anew with their number so that each is a k-mer of its own."""
    def run(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda b, j: F.transform(
            F.sequence(b, F.coalesce(F.get(starts, j + 1), F.size(again)) - 1),
            lambda i: _packed(F.xxhash64(F.shiftright(F.get(again, i), _PLACE_BITS), i - b),
                              F.get(again, i).bitwiseAND(F.lit(_LAST_PLACE))))))

    return F.when(F.size(again) == 0, again).otherwise(_bind(_starts(again, _PLACE_BITS), run))


def _numbers(least: Column) -> Column:
    """One number per pair of classes: which it is, in the leading bits, and the hash of its k-mers in text order."""
    bits = 64 - _NUMBER_BITS
    place = lambda x: x.bitwiseAND(F.lit(_LAST_PLACE))
    hashed = lambda x: F.shiftright(x, _PLACE_BITS)

    def number(x: Column, y: Column) -> Column:
        paired = F.shiftright(x, bits) == F.shiftright(y, bits)
        order = F.when(~F.coalesce(paired, F.lit(False)), F.xxhash64(hashed(x))).when(
            place(x) < place(y), F.xxhash64(hashed(x), hashed(y))).otherwise(F.xxhash64(hashed(y), hashed(x)))
        return x.bitwiseAND(F.lit(-1 << bits)).bitwiseOR(F.shiftrightunsigned(order, 32))

    return F.transform(_starts(least, bits), lambda i: number(F.get(least, i), F.get(least, i + 1)))


def _words(text: Column) -> Column:
    """Words between blanks, and single characters of scripts that have none."""
    apart = f" |(?<={_UNSPACED})(?=[^ ])|(?<=[^ ])(?={_UNSPACED})"
    return F.when(text.rlike(_UNSPACED), F.split(text, apart)).otherwise(F.split(text, " "))


def signature(text: Column) -> Column:
    """Order-MinHash signature of ``text`` as an array of bigints; null counts as empty.

    Words end at blanks; in scripts without blanks every character is a word.
    A text of fewer words than a k-mer is one k-mer.
    Equal texts have equal signatures.
    """
    def from_words(words: Column) -> Column:
        kmer = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(KMER)])
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - KMER, F.lit(0))),
                           lambda i: _packed(kmer(i), i.cast("bigint")))

    def from_sorted(items: Column) -> Column:
        again = F.filter(items, lambda x, i: (i > 0) & (
            F.shiftright(x, _PLACE_BITS) == F.shiftright(F.get(items, i - 1), _PLACE_BITS)))
        every = F.concat(_firsts(items), _bind(again, _numbered_repeats))
        return _bind(_bind(F.sort_array(every), _firsts), _numbers)

    words = _words(F.coalesce(text.cast("string"), F.lit("")))
    return _bind(F.sort_array(_bind(words, from_words)), from_sorted)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal numbers among those that either signature has, from 0 to 1."""
    which = F.array_distinct(F.transform(F.concat(a, b), lambda x: F.shiftright(x, 64 - _NUMBER_BITS)))
    return F.size(F.array_intersect(a, b)) / F.size(which)


def as_text(sig: Column) -> Column:
    return F.array_join(F.transform(sig, lambda x: F.lower(F.hex(x))), "")


def following(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id): for each distinct id the next smaller one; after the smallest comes the largest.

    Ids are sorted in ranges, one task each, and only the ends of the ranges
    are ordered together.
    """
    shared_dir(ids.sparkSession)
    ranged = ids.where("doc_id is not null").select("doc_id").distinct().repartitionByRange("doc_id").select(
        "doc_id", F.spark_partition_id().alias("part")).checkpoint()
    ends = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    every = Window.orderBy("part")
    ends = ends.select("part", F.coalesce(F.lag("top").over(every), F.max("top").over(
        every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("below"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("inside", inside).join(ends, "part").select(
        "doc_id", F.coalesce("inside", "below").alias("next_id"))


def with_edited_copy(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, text, edited): each text and a copy whose last third gives way to the start of the next text.

    The last floor(n/3) of n characters are replaced by as many from the
    document with the next smaller id, or by all it has.  Null texts count as
    empty.  Rows without an id have no next text and lose their last third;
    rows that repeat an id each get a copy.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    wanted = docs.groupBy("doc_id").agg(F.max(third).alias("most")).join(following(docs), "doc_id")
    wanted = wanted.select(F.col("doc_id").alias("for_id"), F.col("next_id"), "most")
    # Both joins deal the same rows by the same key, so the texts are shuffled once.
    named = docs.where("doc_id is not null")
    starts = named.join(wanted, named["doc_id"] == wanted["next_id"]).select(
        "for_id", "next_id", F.left("text", F.col("most")).alias("start"))
    starts = starts.groupBy("for_id", "next_id").agg(F.min("start").alias("start"))
    kept = F.left("text", F.char_length("text") - third)
    edited = named.join(starts, named["doc_id"] == starts["for_id"], "left").select(
        "doc_id", "next_id", "text", F.concat(kept, F.left(F.coalesce("start", F.lit("")), third)).alias("edited"))
    return edited.unionByName(docs.where("doc_id is null").withColumns({"next_id": F.lit(None), "edited": kept}))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Signatures of every text and its edited copy, and how alike they and the next text are.

    Columns: doc_id, n_chars, edited_sha256, signature, edited_signature,
    near_edited, near_next.  Rows without a ``doc_id`` have no next text and a
    null ``near_next``; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    signed = with_edited_copy(docs).select(
        "doc_id", "next_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        signature(F.col("text")).alias("signature"), signature(F.col("edited")).alias("edited_signature")).checkpoint()
    others = signed.groupBy(F.col("doc_id").alias("other")).agg(F.min("signature").alias("next_signature"))
    return signed.join(others, signed["next_id"] == others["other"], "left").select(
        "doc_id", "n_chars", "edited_sha256", "signature", "edited_signature",
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))
