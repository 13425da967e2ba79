"""Text quality by positive-unlabelled learning.

Only good documents are marked; everything else is unlabelled and mostly good
too.  The classifier minimises the non-negative unbiased risk: the loss on
trusted positives, plus the loss of calling unlabelled text bad, less the part
of it that good text within the unlabelled causes.  That difference can't be
negative for a true risk, so steps that would make it so are turned back.  The
share of good text among the unlabelled (the class prior) is estimated first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookup import size_checked_broadcast

# Rows of each kind, positive and unlabelled, that one fit uses at most.
MAX_FIT_ROWS = 20_000
# Bytes read at once from one text.
_CHUNK = 1 << 20


def _kinds() -> np.ndarray:
    """Kind of each byte: single signs, and one kind each for letters by case, digits and bytes beyond ASCII."""
    kind = np.zeros(256, dtype=np.int64)
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?",
              "|", "*#$%&", "<>{}[]\\/=_~^", "'\"()-"]
    for k, group in enumerate(groups, 2):
        for c in group:
            kind[ord(c)] = k
    kind[128:] = 1
    return kind


KIND = _kinds()
KINDS = int(KIND.max()) + 1
FEATURES = KINDS * KINDS + 6


def features(text: bytes) -> np.ndarray:
    """Shape of a text: shares of adjacent byte kinds, length, and how much of it repeats."""
    pairs = np.zeros(KINDS * KINDS)
    for at in range(0, len(text), _CHUNK):
        k = KIND[np.frombuffer(text, np.uint8, min(_CHUNK + 1, len(text) - at), at)]
        pairs += np.bincount(k[:-1] * KINDS + k[1:], minlength=len(pairs))
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    rest = [np.log1p(len(text)), len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
            np.log1p(len(text) / len(lines))]
    return np.concatenate([np.sqrt(pairs / max(1, len(text))), rest]).astype(np.float32)


def text_features(rows: DataFrame) -> DataFrame:
    """``rows`` with the column ``text`` replaced by its ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t or b"") for t in batch.column("text").to_pylist()]
            flat = pa.array(np.concatenate(x) if x else np.zeros(0, np.float32))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * FEATURES), flat)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, lists], [*kept.schema.names, "features"])

    schema = rows.drop("text").withColumn("features", F.array(F.lit(0.0).cast("float"))).schema
    for field in schema:
        field.nullable = True
    return rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


@dataclass
class QualityModel:
    """Standardised linear classifier and the class prior it was fitted with."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, rounds: int = 800,
             decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias after Adam steps on the non-negative risk with logistic loss.

    Without a ``prior``, positives are simply told from the unlabelled.
    """
    w = np.zeros(positive.shape[1] + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (positive, unlabelled))
    share = 1.0 if prior is None else prior
    for t in range(1, rounds + 1):
        zp, zu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        good = share * (sp - 1) @ p / len(p)  # gradient of the loss on positives
        bad = su @ u / len(u)  # of calling the unlabelled bad
        if prior is not None:
            bad = bad - prior * sp @ p / len(p)
            if _softplus(zu).mean() - prior * _softplus(zp).mean() < 0:
                good, bad = 0 * good, -bad
        g = good + bad + decay * np.r_[w[:-1], 0]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.03 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w[:-1], float(w[-1])


def _estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled.

    A classifier of positives against unlabelled ranks the half it was not
    fitted on.  In the top of that ranking are next to no negatives, so there
    the ratio of both groups' shares is the prior; elsewhere it is larger.
    """
    w, b = _descend(positive[::2], unlabelled[::2], None)
    p, u = np.sort(positive[1::2] @ w + b), np.sort(unlabelled[1::2] @ w + b)
    if not len(p) or not len(u):
        return 0.5
    cuts = np.quantile(p, np.linspace(0, 0.9, 91))
    above_p, above_u = (1 - np.searchsorted(x, cuts) / len(x) for x in (p, u))
    doubt = np.sqrt(1 / len(p)) + np.sqrt(1 / len(u))
    best = np.argmin((above_u + doubt) / np.maximum(above_p, 1e-9))
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fit on feature rows of trusted positives and of unlabelled text; the prior is estimated if not given.

    Without rows of either kind there is nothing to learn, and every score is the prior.
    """
    both = np.concatenate([positive, unlabelled]) if len(positive) + len(unlabelled) else np.zeros((1, FEATURES))
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    if not len(p) or not len(u):
        prior = 0.5 if prior is None else prior
        return QualityModel(mean, scale, np.zeros(both.shape[1]), float(np.log(prior / (1 - prior))), prior)
    prior = _estimated_prior(p, u) if prior is None else prior
    return QualityModel(mean, scale, *_descend(p, u, prior), prior)


def _sampled_features(rows: DataFrame, most: int) -> np.ndarray:
    """Features of up to about ``most`` rows (doc_id, text), chosen by a hash of the id."""
    share = most / max(1, rows.select("doc_id").count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003))
    # Ordered, so that the fit does not depend on the order of tasks.
    got = text_features(rows.select("doc_id", "text")).toArrow().sort_by("doc_id")["features"].combine_chunks()
    return got.values.to_numpy().reshape(-1, FEATURES).astype(np.float64)


def train(docs: DataFrame, trusted: DataFrame, prior: float | None = None, most: int = MAX_FIT_ROWS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text), of which the ids in ``trusted`` are known to be good.

    At most about ``most`` trusted and as many other documents are used.
    """
    marks = size_checked_broadcast(trusted.select("doc_id").distinct())
    return fit(_sampled_features(docs.join(marks, "doc_id", "left_semi"), most), _sampled_features(docs, most), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without its text and with ``score``, the probability that the text is good.

    Null texts count as empty and are scored like any other.  An existing
    column ``score`` is replaced; an empty table stays empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t or b"") for t in batch.column("text").to_pylist()]
            score = model.score(np.array(x).reshape(-1, FEATURES))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(score, pa.float64())], [*kept.schema.names, "score"])

    docs = docs.drop("score").withColumn("text", F.col("text").cast("binary"))
    schema = docs.drop("text").withColumn("score", F.lit(0.0)).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(run, schema)
