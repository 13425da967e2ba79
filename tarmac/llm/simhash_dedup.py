"""Near-duplicate documents by SimHash fingerprints and a covering code of anchors.

Two 64-bit fingerprints at most three bits apart have a 32-bit half in which
they differ in at most one bit.  The anchors of a half are the words of a
perfect Hamming code over 31 of its bits, with the last bit free: every half
lies within one bit of an anchor (the covering radius), so both members of
such a pair lie within two bits of one common anchor.  Each distinct
fingerprint is therefore copied to the 17 anchors within two bits of each
half, and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.aside import restored, set_aside
from tarmac.llm.components import connected_components
from tarmac.operators.lookup import size_checked_broadcast
from tarmac.session import shared_dir

SEED = 42
MAX_BITS = 3
# Anchors with more fingerprints than this are divided further before any
# comparison, see ``_anchored``.
DENSE_ANCHOR = 4096
# Hashes held at once while one text is summed up.
_CHUNK = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number.

    ASCII letters count as lower case, words end at ASCII white space, and a
    bit is set if it is set in over half of the shingles' hashes.  A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    sums = np.zeros(64, dtype=np.int64)
    for at in range(0, last, _CHUNK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                  for i in range(at, min(last, at + _CHUNK))]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        sums += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(sums * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fp) for every row of ``docs``; ``fp`` is the fingerprint's bit pattern as a bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([simhash(x or b"", shingle) for x in batch.column(2).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fps.view(np.int64))], ["doc_id", "text_hash", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, text_hash bigint, fp bigint")


def _near_anchors(half: Column) -> Column:
    """All anchors within two bits of a 32-bit ``half``.

    Bits 0 to 30 are the positions 1 to 31 of the Hamming code.  The xor of
    the set positions (the syndrome s) is 0 for a code word; flipping i and
    i^s gives a code word for every i, and flipping s alone gives the nearest.
    """
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        parity = F.bit_count(half.bitwiseAND(F.lit(mask))) % 2
        syndrome = syndrome + parity * (1 << k)

    def flipped(h: Column, s: Column) -> Column:
        bit = lambda i: F.when(i == 0, F.lit(0).cast("bigint")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), i - 1))
        pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i.bitwiseXOR(s) < i)
        words = F.transform(pairs, lambda i: h.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(s))))
        nearest = h.bitwiseXOR(bit(s))
        return F.concat(F.when(s == 0, F.array(h)).otherwise(words), F.array(nearest.bitwiseXOR(F.lit(1 << 31))))

    # Bound as lambda variables, the half and its syndrome are computed once.
    return F.flatten(F.transform(F.array(F.struct(half.alias("h"), syndrome.cast("int").alias("s"))),
                                 lambda x: flipped(x["h"], x["s"])))


def _anchored(distinct: DataFrame, dense: int) -> DataFrame:
    """(place, fp, doc_id): every fingerprint at each of its anchors.

    At an anchor whose fingerprints exceed ``dense``, those are told apart by
    the four bytes of the other half as well: three differing bits leave at
    least one byte equal.  This divides crowded anchors and loses no pair.
    """
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    halves = distinct.select("fp", "doc_id", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), high.alias("half"), low.alias("rest")),
        F.struct(F.lit(1).alias("side"), low.alias("half"), high.alias("rest")))).alias("x"))
    at = halves.select("fp", "doc_id", "x.side", "x.rest", F.explode(_near_anchors(F.col("x.half"))).alias("anchor"))
    crowded = at.groupBy("side", "anchor").count().where(F.col("count") > dense).select(
        "side", "anchor", F.lit(True).alias("crowded"))
    crowded = crowded.checkpoint()
    if crowded.isEmpty():
        return at.select(F.xxhash64("side", "anchor").alias("place"), "fp", "doc_id")
    octets = F.array(*[F.struct(F.lit(k).alias("k"), F.shiftright("rest", 8 * k).bitwiseAND(F.lit(255)).alias("v"))
                       for k in range(4)])
    whole = F.array(F.struct(F.lit(-1).alias("k"), F.lit(0).cast("bigint").alias("v")))
    return (at.join(size_checked_broadcast(crowded), ["side", "anchor"], "left")
            .withColumn("part", F.explode(F.when(F.col("crowded"), octets).otherwise(whole)))
            .select(F.xxhash64("side", "anchor", "part.k", "part.v").alias("place"), "fp", "doc_id"))


def _tree(fp: np.ndarray, ids: np.ndarray, bits: int) -> list[np.ndarray]:
    """Links that join what can be reached within ``bits``, one fewer than the members of each such set."""
    out, rest = [], np.arange(len(fp))
    while len(rest) > 1:
        root, todo, rest = rest[0], [rest[0]], rest[1:]
        while todo and len(rest):
            near = np.bitwise_count(fp[rest] ^ fp[todo.pop()]) <= bits
            if near.any():
                hits, rest = rest[near], rest[~near]
                out.append(np.stack([np.full(len(hits), ids[root]), ids[hits]]))
                todo.extend(hits)
    return out


def _links_in_places(bits: int):
    """Function over rows sorted by place that gives the links within each place."""
    def found(place: np.ndarray, fp: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sizes = np.diff(np.r_[starts, len(place)])
        out = [np.zeros((2, 0), dtype=np.int64)]
        two = starts[sizes == 2]
        two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= bits]
        out.append(np.stack([ids[two], ids[two + 1]]))
        for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            out += _tree(fp[a:a + n], ids[a:a + n], bits)
        a, b = np.unique(np.concatenate(out, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held and now[0][-1] == held[0][0][0]:  # still the same place
                held.append(now)
                continue
            now = [np.concatenate(c) for c in zip(*held, now)]
            last = np.flatnonzero(now[0] != now[0][-1])
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield found(now[0][:cut], now[1][:cut].view(np.uint64), now[2][:cut])
            held = [[c[cut:] for c in now]]
        if held:
            now = [np.concatenate(c) for c in zip(*held)]
            yield found(now[0], now[1].view(np.uint64), now[2])

    return run


def _components(distinct: DataFrame, max_bits: int, dense: int) -> DataFrame:
    """(node, component) of the linked ones among ``distinct`` fingerprints (fp, doc_id), named by ``doc_id``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of up to three bits")
    placed = _anchored(distinct, dense).repartition("place").sortWithinPartitions("place")
    return connected_components(placed.mapInArrow(_links_in_places(max_bits), "a bigint, b bigint"))


def simhash_classes(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS,
                    dense: int = DENSE_ANCHOR) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits (three at
    most) are linked; ``component_id`` is the smallest ``doc_id`` that can be
    reached over links.  Copies share a fingerprint and are compared once.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows without a ``doc_id`` get the class of their fingerprint, or null if
    no row with an id has it.  Columns other than ``doc_id`` and ``text`` are
    not read.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).select("doc_id", "fp").checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").checkpoint()
    roots = _components(distinct, max_bits, dense)
    classes = distinct.join(roots, distinct["doc_id"] == roots["node"], "left").select(
        "fp", F.coalesce("component", "doc_id").alias("component_id"))
    return marked.join(classes, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the document with the smallest id stays.

    Rows without a ``doc_id`` belong to no class by id and all stay.  Classes
    are formed by text alone, so different texts that share a ``doc_id`` don't
    replace each other; rows that repeat both are reduced to one.
    """
    shared_dir(docs.sparkSession)
    named = docs.where("doc_id is not null")
    distinct = fingerprints(named, shingle).groupBy("fp").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).checkpoint()
    roots = _components(distinct.select("fp", F.col("fp").alias("doc_id")), max_bits, DENSE_ANCHOR)
    kept = distinct.join(roots, distinct["fp"] == roots["node"], "left").groupBy(F.coalesce("component", "fp")).agg(
        F.min("first").alias("first")).select("first.doc_id", F.col("first.text_hash").alias("_text_hash"))
    key = ["doc_id", "_text_hash"]
    named = set_aside(named, "doc_id", "text").withColumn("_text_hash", F.xxhash64("text")).join(kept, key, "left_semi").dropDuplicates(key)
    return restored(named, docs, ["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
