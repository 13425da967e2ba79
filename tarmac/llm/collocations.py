"""Phrases whose words occur together more often than their parts would suggest.

Every place in a text where a word begins is a suffix pointer.  Pointers are
dealt out by the words they begin with, and each group is sorted by multikey
quicksort: split in three by the next word, then the part with equal words by
the word after it.  The size of an equal part is the count of the phrase that
its pointers share.  A part smaller than the least count of interest is
abandoned unsorted, which is the fate of most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shared_dir

UNDETERMINED = "und"
# Pointers that one task sorts at once.  A word that begins more is told apart by the words after it.
HELD = 1 << 21
# Bytes of text taken apart at once; a longer text is taken whole.
_CHUNK = 24 << 20
# Parts up to this size are finished by a plain sort.
_SMALL = 4096

# Letters A-Z in lower case, a tab as a blank, and the ends of pieces as a line break.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of the same language joined by line breaks, up to ``_CHUNK`` bytes at once."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(language, []).append(text.as_py())
            size += len(held[language][-1])
            if size > _CHUNK:
                yield from ((k, b"\n".join(v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, b"\n".join(v)) for k, v in held.items())


def _split(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of ``text``, the number of each word in it, and whether a piece begins there."""
    data = np.frombuffer(text.translate(_FOLD), np.uint8)
    inside = np.concatenate([[False], (data != 32) & (data != 10), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])])
    coded = words.dictionary_encode()
    begins = np.zeros(len(starts) + 1, dtype=bool)
    begins[np.searchsorted(starts, np.flatnonzero(data == 10))] = True
    return coded.dictionary, coded.indices.to_numpy(), begins[:-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, text in _texts_by_language(batches):
        words, codes, _ = _split(text)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(words), pa.string()), words.cast(pa.string()),
                                          pa.array(np.bincount(codes, minlength=len(words)))], ["lang", "word", "n"])


def _runs(columns: list[np.ndarray]) -> np.ndarray:
    """Where a row of the sorted ``columns`` differs from the one before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _route(words: np.ndarray, common: np.ndarray, code: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each pointer: by its first word, and by the next one as well as long as all before are common.

    Bucket numbers tell by how many words a pointer was dealt, counted from 0 in steps of ``buckets``.
    """
    hashed = code[words[0]]
    depth = np.zeros(words.shape[1], dtype=np.int64)
    deeper = np.ones(words.shape[1], dtype=bool)
    for before, word in zip(words, words[1:]):
        deeper &= common[before]
        hashed = np.where(deeper, (hashed * 1_000_003 + code[word]) % (1 << 40), hashed)
        depth += deeper
    return depth * buckets + hashed % buckets


def _deal(size: int, common: dict[str, set[bytes]], buckets: dict[str, int]):
    """Pointers as blocks: one row per bucket with its own list of words, equal pointers counted as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _texts_by_language(batches):
            words, codes, begins = _split(text)
            if len(codes) < 2:
                continue
            # Number 0 stands for the end of a piece.
            following = np.concatenate([codes + 1, np.zeros(size, np.int32)]).astype(np.int32)
            stop = np.concatenate([begins, np.ones(size, dtype=bool)])
            columns, ended = [following[:len(codes)]], np.zeros(len(codes), dtype=bool)
            for k in range(1, size):
                ended |= stop[k:k + len(codes)]
                columns.append(np.where(ended, 0, following[k:k + len(codes)]))
            pointers = np.stack(columns)
            pointers = pointers[:, pointers[1] > 0]
            if not pointers.shape[1]:
                continue
            own = words.to_pylist()
            known = common.get(language, set())
            bucket = _route(pointers, np.array([False] + [w in known for w in own]),
                            np.array([0] + [zlib.crc32(w) for w in own], dtype=np.int64), buckets.get(language, 1))
            order = np.lexsort([*pointers[::-1], bucket])
            pointers, bucket = pointers[:, order], bucket[order]
            first = _runs([bucket, *pointers])
            counts = np.diff(np.append(first, len(bucket))).astype(np.int32)
            pointers, bucket = pointers[:, first], bucket[first]
            cuts = _runs([bucket])
            for a, b in zip(cuts, np.append(cuts[1:], len(bucket))):
                used, number = np.unique(pointers[:, a:b], return_inverse=True)
                if used[0] > 0:  # the end of a piece keeps its number
                    used, number = np.insert(used, 0, 0), number + 1
                block = np.vstack([number.reshape(size, b - a), counts[a:b]]).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language], pa.string()), pa.array([int(bucket[a])]),
                     pa.array([b"\n".join(own[i - 1] for i in used[1:])], pa.binary()), pa.array([block.tobytes()], pa.binary())],
                    ["lang", "bucket", "words", "pointers"])
    return run


def equal_parts(pointers: np.ndarray, counts: np.ndarray, least: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases that the columns of ``pointers`` begin with, as (their words by row, how often).

    ``least`` holds the smallest count of interest for phrases of one word, of
    two and so on, none smaller than the one before it.  Phrases of one word
    are left out.
    """
    size = len(pointers)
    waiting = [(np.arange(pointers.shape[1]), 0)]
    while waiting:
        part, depth = waiting.pop()
        if counts[part].sum() < least[depth]:
            continue
        if len(part) <= _SMALL:
            part = part[np.lexsort(pointers[depth:, part][::-1])]
            rows, own = pointers[:, part], counts[part]
            for k in range(max(depth, 1), size):
                first = _runs(list(rows[depth:k + 1]))
                total = np.add.reduceat(own, first)
                kept = (total >= least[k]) & (rows[k, first] > 0)
                yield rows[:k + 1, first[kept]], total[kept]
            continue
        word = pointers[depth, part]
        pivot = np.sort(word[[0, len(word) // 2, -1]])[1]
        waiting += [(part[word < pivot], depth), (part[word > pivot], depth)]
        part = part[word == pivot]
        total = counts[part].sum()
        if pivot > 0 and total >= least[depth]:
            if depth:
                yield pointers[:depth + 1, part[:1]], np.array([total])
            if depth + 1 < size:
                waiting.append((part, depth + 1))


def _sort(size: int, least: int, buckets: dict[str, int]):
    """Counts of the phrases in one bucket.

    Pointers dealt by their first k words are all here if they share k words;
    of shorter phrases this bucket has only a part, however small.
    """
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        language, bucket = (k.as_py() for k in key)
        vocabularies = [pa.array(w.as_py().split(b"\n"), pa.binary()) for w in table["words"]]
        merged = pa.chunked_array(vocabularies).dictionary_encode().combine_chunks()
        words, codes = merged.dictionary, merged.indices.to_numpy() + 1
        blocks, at = [], 0
        for own, block in zip(vocabularies, table["pointers"]):
            numbers = np.frombuffer(block.as_py(), "<i4").reshape(size + 1, -1)
            code = np.concatenate([[0], codes[at:at + len(own)]])
            blocks.append(np.vstack([code[numbers[:-1]], numbers[-1:]]).astype(np.int32))
            at += len(own)
        pointers = np.hstack(blocks)
        dealt_by = bucket // buckets.get(language, 1) + 1
        phrases, counts = [pa.array([], pa.binary())], [np.array([], np.int64)]
        for found, n in equal_parts(pointers[:-1], pointers[-1].astype(np.int64), [1 if k + 1 < dealt_by else least for k in range(size)]):
            phrases.append(pc.binary_join_element_wise(*[words.take(pa.array(row - 1)) for row in found], b" "))
            counts.append(n)
        phrase = pa.concat_arrays(phrases).cast(pa.string())
        return pa.table({"lang": pa.array([language] * len(phrase), pa.string()), "phrase": phrase, "n": np.concatenate(counts)})
    return run


def count_phrases(docs: DataFrame, size: int = 3, least: int = 10, held: int = HELD) -> tuple[DataFrame, DataFrame]:
    """(words, phrases) of ``docs`` (text, lang), each as (lang, phrase, n).

    Words are all words; phrases have 2 to ``size`` words and occur at least
    ``least`` times.  Words are counted first: those that begin more than
    ``held`` phrases, of which there are at most a ``held``-th of all words,
    are what the tasks must know to deal the pointers out evenly.
    """
    shared_dir(docs.sparkSession)
    lower = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    words = lower.mapInArrow(_count_words, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).checkpoint()
    common: dict[str, set[bytes]] = {}
    for row in words.where(F.col("n") > held).collect():
        common.setdefault(row["lang"], set()).add(row["phrase"].encode())
    large = words.groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") > held)
    buckets = {row["lang"]: -(-2 * row["n"] // held) for row in large.collect()}
    dealt = lower.mapInArrow(_deal(size, common, buckets), "lang string, bucket bigint, words binary, pointers binary")
    counts = dealt.groupBy("lang", "bucket").applyInArrow(_sort(size, least, buckets), "lang string, phrase string, n bigint")
    phrases = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, phrases.checkpoint()


def _joined(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, size: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50,
                 held: int = HELD) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang) by how much their parts depend on each other.

    Columns: lang, rank, phrase, a (how often it occurs), l and r (its first
    and its last part), n (words of the language) and score, a * a / (l * r) in
    millionths.  A phrase is cut where that is lowest, at the first such place.
    A phrase is left out if a longer one around it makes up at least
    ``covered_percent`` of its occurrences.

    Letters A-Z count as lower case.  Phrases don't reach across . , ; : ! ?
    and line breaks.  Null texts count as empty, a null language as ``und``.
    Repeated rows count each time, other columns are not read, and an empty
    table gives an empty result.
    """
    words, phrases = count_phrases(docs, size, least, held)
    parts = words.where(F.col("n") >= least).unionByName(phrases)
    found = phrases.withColumn("words", F.split("phrase", " "))
    length = F.size("words")

    # Parts of phrases that lie inside a longer one, with its count.
    inner = found.where(length > 2).select("lang", "n", "words", F.explode(F.sequence(F.lit(2), length - 1)).alias("k")).select(
        "lang", "n", "words", "k", F.explode(F.sequence(F.lit(1), length - F.col("k") + 1)).alias("i"))
    around = inner.groupBy("lang", _joined(F.col("i"), F.col("k")).alias("phrase")).agg(F.max("n").alias("longer"))
    covered = F.coalesce(F.col("longer") * 100 >= F.col("n") * covered_percent, F.lit(False))
    own = found.join(around, ["lang", "phrase"], "left").where(~covered)

    cut = own.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.lit(1), F.col("k")).alias("left"), _joined(F.col("k") + 1, length - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products of counts may pass 64 bits.
    score = F.expr("cast((cast(1000000 as decimal(38,0)) * a * a) div (cast(l as decimal(38,0)) * r) as bigint)")
    best = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
