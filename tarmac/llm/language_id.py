"""Language identification by prediction by partial matching (PPM).

For every language, counts of bytes after the two, one and no bytes before
them form a context tree.  A byte's probability comes from the longest
context that has seen it, reached through escape probabilities.  With the
counts frozen after training, the exact code length of every byte in every
context is a fixed number.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.aside import restored, set_aside

UNDETERMINED = "und"
# Bytes read at once from one text.
_CHUNK = 1 << 20


def _folded() -> np.ndarray:
    """Symbol of each byte: letters and bytes beyond ASCII keep their own, white space, digits and signs share one each."""
    symbol = np.arange(256)
    for code in range(128):
        c = chr(code)
        symbol[code] = ord(" " if c.isspace() or code < 32 else "0" if c.isdigit() else c.lower() if c.isalpha() else ".")
    return np.unique(symbol, return_inverse=True)[1].astype(np.int64)


SYMBOL = _folded()
SIZE = int(SYMBOL.max()) + 1
BLANK = int(SYMBOL[32])


def _trigrams(text: bytes, symbol: np.ndarray, size: int, blank: int) -> Iterator[np.ndarray]:
    """Number of each byte with its two predecessors; a text begins after two blanks."""
    before = np.full(2, blank)
    for at in range(0, len(text), _CHUNK):
        s = np.concatenate([before, symbol[np.frombuffer(text, np.uint8, min(_CHUNK, len(text) - at), at)]])
        yield (s[:-2] * size + s[1:-1]) * size + s[2:]
        before = s[-2:]


@dataclass
class ContextTrees:
    """Frozen trees: the code length of a byte after two others, in every language.

    ``shorter`` is what a byte costs after one other, ``escape`` what it costs
    to get there from the two before it.  For those trigrams that a language
    has seen, ``gain`` is the difference to their sum, at most 0.  So the trees take 8 bytes
    for each language and pair of symbols, and 6 for each trigram that a
    language has seen.
    """

    languages: list[str]
    symbol: np.ndarray
    size: int
    escape: np.ndarray  # [pair of symbols, language]
    shorter: np.ndarray  # likewise
    trigrams: np.ndarray  # all that any language has seen, sorted
    starts: np.ndarray  # where each begins in the next two
    language: np.ndarray
    gain: np.ndarray

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of the trigrams ``codes`` in each language."""
        found, times = np.unique(codes, return_counts=True)
        total = times @ (self.escape[found // self.size] + self.shorter[found % self.size ** 2]).astype(np.float64)
        at = np.searchsorted(self.trigrams, found)
        seen = np.take(np.append(self.trigrams, -1), at) == found
        at, times = at[seen], times[seen]
        held = self.starts[at + 1] - self.starts[at]
        every = np.repeat(self.starts[at] - np.cumsum(held) + held, held) + np.arange(held.sum())
        return total + np.bincount(self.language[every], self.gain[every] * np.repeat(times, held), len(self.languages))


def _lower_bytes(text: str = "text") -> Column:
    return F.lower(F.col(text).cast("string")).cast("binary")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = (c.to_pylist() for c in batch.columns)
        for language in sorted(set(languages)):
            n = np.zeros(SIZE ** 3, dtype=np.int64)
            held: list[np.ndarray] = []
            for own, text in zip(languages, texts):
                if own == language:
                    held += _trigrams(text, SYMBOL, SIZE, BLANK)
                    if sum(map(len, held)) > _CHUNK:
                        n += np.bincount(np.concatenate(held), minlength=len(n))
                        held = []
            if held:
                n += np.bincount(np.concatenate(held), minlength=len(n))
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])],
                                             ["lang", "trigram", "n"])


def _code_lengths(trigrams: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(escape, shorter, own) bits from the trigram counts ``n`` of one language, see ``ContextTrees``.

    A context that has seen T symbols of D kinds leaves D / (T + D) to what it
    has not seen; below the empty context, all symbols are equally likely.
    """
    p = np.full(size, 1.0 / size)
    for length in (1, 2):
        level = np.bincount(trigrams % size ** length, n, size ** length).reshape((size,) * length)
        total, kinds = level.sum(axis=-1, keepdims=True), (level > 0).sum(axis=-1, keepdims=True)
        mass = np.maximum(total + kinds, 1)
        p = np.where(level > 0, level / mass, np.where(total > 0, kinds / mass, 1.0) * p)
    total, kinds = (np.bincount(trigrams // size, w, size ** 2) for w in (n, None))
    mass = np.maximum(total + kinds, 1)
    return -np.log2(np.where(total > 0, kinds / mass, 1.0)), -np.log2(p).ravel(), -np.log2(n / mass[trigrams // size])


def train(docs: DataFrame) -> ContextTrees:
    """Context trees of every language in ``docs`` (text, lang), from all its rows.

    Rows with a null text or language are skipped.  Counts are summed in the
    tasks; what reaches the driver is one number per language and trigram.
    """
    known = docs.where("text is not null and lang is not null").select("lang", _lower_bytes().alias("text"))
    counts = known.mapInArrow(_count, "lang string, trigram bigint, n bigint").groupBy("lang", "trigram").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique().tolist())
    # Symbols that never occur share one number, which keeps the table small.
    code = counts["trigram"].to_numpy(dtype=np.int64)
    parts = [code // SIZE ** 2, code // SIZE % SIZE, code % SIZE]
    used = np.unique(np.concatenate([*parts, [BLANK]]))
    number = np.full(SIZE, len(used))
    number[used] = np.arange(len(used))
    size = len(used) + 1
    code = (number[parts[0]] * size + number[parts[1]]) * size + number[parts[2]]
    of = np.searchsorted(languages, counts["lang"].to_numpy().astype(str)) if len(languages) else np.zeros(0, np.int64)
    n, gain = counts["n"].to_numpy(dtype=np.float64), np.zeros(len(code), np.float32)
    escape, shorter = (np.zeros((size ** 2, len(languages)), np.float32) for _ in range(2))
    for k in range(len(languages)):
        own = np.flatnonzero(of == k)
        escape[:, k], shorter[:, k], bits = _code_lengths(code[own], n[own], size)
        gain[own] = bits - escape[code[own] // size, k] - shorter[code[own] % size ** 2, k]
    order = np.lexsort([of, code])
    trigrams, starts = np.unique(code[order], return_index=True)
    return ContextTrees(languages, number[SYMBOL], size, escape, shorter, trigrams, np.append(starts, len(code)),
                        of[order].astype(np.int16 if len(languages) < 1 << 15 else np.int32), gain[order])


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, reading only ``text`` of each row.

    ``score`` is the winner's share of probability among the languages, all
    equally likely beforehand.  Texts that are null or have no letter, and all
    texts if nothing was learned, give ``und`` with score 0.  Of languages
    with equal code length the alphabetically first wins.  Existing columns
    named ``lang_pred`` or ``score`` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = sent.value
        blank = int(t.symbol[32])
        for batch in batches:
            found, score = [], []
            for text in batch.column("_bytes").to_pylist():
                if text is None or not t.languages:
                    found.append(UNDETERMINED)
                    score.append(0.0)
                    continue
                total = sum((t.bits(x) for x in _trigrams(text, t.symbol, t.size, blank)), np.zeros(len(t.languages)))
                best = int(total.argmin())
                found.append(t.languages[best])
                score.append(float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum()))
            kept = batch.drop_columns(["_bytes"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.string()), pa.array(score, pa.float64())],
                                             [*kept.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    aside = set_aside(docs, "text")
    lettered = aside.select("*", F.when(F.col("text").rlike(r"\p{L}"), _lower_bytes()).alias("_bytes"))
    schema = aside.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return restored(lettered.mapInArrow(run, schema), docs, ["text"], "lang_pred", "score")
