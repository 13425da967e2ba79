"""Toxicity by weak supervision.

Many weak voters look at a document: each is an entry of a lexicon (a short
word, or the beginning shared by a family of words) that labelled documents
show to be typical of toxic text, or a pattern of how entries occur.  A
generative label model estimates how often each voter is right and how far
voters repeat each other, and turns their votes into a probability for every
document, labelled or not.  A linear classifier learns from those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookup import size_checked_broadcast

# Lengths of the word beginnings that may enter the lexicon; a shorter word is its own beginning.
STEMS = (4, 5, 6)
LEXICON_SIZE = 400
# Labelled documents that the label model and the classifier are fitted on at
# most, and unlabelled ones.
MAX_FIT_ROWS = 20_000
_CHUNK = 1 << 20


def _words(text: str) -> Iterator[list[str]]:
    """The lower-case words of a text, in lists of bounded size."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + _CHUNK)
        end = len(text) if end < 0 else end
        yield text[at:end].lower().split()
        at = end


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per stem, apart by label."""
    for batch in batches:
        found = Counter(), Counter()
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            stems = {w[:n] for words in _words(text) for w in set(words) for n in STEMS}
            found[toxic].update(stems)
        stems = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([found[0][s] for s in stems], pa.int64()),
                                          pa.array([found[1][s] for s in stems], pa.int64())], ["stem", "clean", "toxic"])


def mine_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> list[str]:
    """The ``size`` stems most typical of toxic documents.

    ``labelled`` has (text, toxic); every row counts.  A stem must occur in at
    least three toxic documents and be ten times as frequent in them as in
    clean ones.  Rows with a null text or label are skipped.
    """
    known = labelled.where("text is not null and toxic is not null").select(
        F.col("text").cast("string"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    clean, toxic = known.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    counts = known.mapInArrow(_stem_counts, "stem string, clean bigint, toxic bigint").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = (F.col("toxic") / max(1, toxic)) / ((F.col("clean") + 0.5) / max(1, clean))
    best = counts.where((F.col("toxic") >= 3) & (ratio >= 10)).orderBy(
        (F.col("toxic") * F.log(ratio)).desc(), "stem").limit(size)
    return sorted(r.stem for r in best.collect())


@dataclass
class Voters:
    """The lexicon as voters, with three more that watch how often entries occur."""

    lexicon: list[str]

    def __post_init__(self) -> None:
        self.index = {s: i for i, s in enumerate(self.lexicon)}
        self.heads = {s[:min(STEMS)] for s in self.lexicon}
        self.size = len(self.lexicon) + 3

    def votes(self, text: str | None) -> np.ndarray:
        """1 for each voter that speaks: lexicon entries found, then none found, several words found, found often."""
        out = np.zeros(self.size, dtype=np.float32)
        hits, total = Counter(), 0
        for words in _words(text or ""):
            total += len(words)
            hits.update(w for w in words if w[:min(STEMS)] in self.heads)
        matched = Counter()
        for word, n in hits.items():
            own = {i for k in STEMS if (i := self.index.get(word[:k])) is not None}
            if own:
                matched[word] = n
                out[list(own)] = 1
        out[-3:] = not matched, len(matched) > 1, matched.total() * 200 > total
        return out


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Probability of toxicity of each row of ``votes`` under the generative label model.

    ``labels`` (1, 0, or -1 if unknown) start the estimate of each voter's
    accuracy, the share of toxic documents among those it speaks up on; the
    rounds then re-estimate accuracies from all rows, where those without a
    label never outweigh the others.  Voters that speak up on
    the same documents share their weight: each is divided by the sum of its
    correlations with all voters, measured within the classes.  Dividing so
    leaves the votes' sum right in order but too small; two numbers fitted on
    the labelled rows set its scale.
    """
    known = labels >= 0
    base = (labels[known].sum() + 1) / (known.sum() + 2)
    p = np.where(known, labels, base).astype(np.float64)
    weight = known.astype(np.float64)
    logit = lambda x: np.log(x / (1 - x))
    for _ in range(rounds):
        y = np.where(known, labels, p)
        accuracy = ((weight * y) @ votes + 2 * base) / (weight @ votes + 2)
        within = votes.astype(np.float64)
        for share in (weight * y, weight * (1 - y)):
            within -= np.outer(share / np.maximum(weight, 1e-9), share @ votes / max(share.sum(), 1e-9))
        within *= np.sqrt(weight)[:, None]
        spread = np.sqrt((within ** 2).sum(axis=0)) + 1e-6
        repeats = np.maximum(1, np.maximum(within.T @ within / np.outer(spread, spread), 0).sum(axis=1))
        evidence = (logit(np.clip(accuracy, 1e-3, 1 - 1e-3)) - logit(base)) / repeats
        z = votes @ evidence
        slope, level = fit_linear(z[known, None], labels[known].astype(np.float64))
        p = 1 / (1 + np.exp(-np.clip(slope * z + level, -30, 30)))
        weight = np.where(known, 1.0, min(1.0, known.sum() / max(1, (~known).sum())))
    return p


def fit_linear(x: np.ndarray, target: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights and, last, the bias of a logistic classifier on soft targets, by Adam steps."""
    x = np.column_stack([x, np.ones(len(x))])  # in double precision, as the weights are
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for t in range(1, rounds + 1):
        g = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - target) @ x / len(x) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


@dataclass
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        z = self.voters.votes(text) @ self.weights[:-1] + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_FIT_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The lexicon comes from every labelled document.  The label model and the
    classifier use at most about ``most`` labelled and as many unlabelled
    documents, each chosen by a hash of the id, so that unlabelled text never
    crowds out labels.  Without labelled documents every score is low.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    joined = docs.select("doc_id", "text").join(size_checked_broadcast(marks), "doc_id", "left")
    voters = Voters(mine_lexicon(joined.select("text", "toxic")))
    unknown = F.col("toxic").isNull()
    below = [int(min(1, most / max(1, n)) * 1_000_003) for n in joined.agg(F.count_if(unknown), F.count_if(~unknown)).first()]
    rows = joined.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.when(unknown, below[0]).otherwise(below[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, toxic = batch.columns
            votes = [np.flatnonzero(voters.votes(t)) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([ids, toxic, pa.array(votes, pa.list_(pa.int64()))], ["doc_id", "label", "votes"])

    # Ordered, so that the fit does not depend on the order of tasks.
    got = rows.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.coalesce(F.col("toxic").cast("int"), F.lit(-1))
                      ).mapInArrow(run, "doc_id bigint, label int, votes array<bigint>").toArrow().sort_by("doc_id")
    votes = np.zeros((got.num_rows, voters.size), dtype=np.float32)
    for i, own in enumerate(got["votes"].to_pylist()):
        votes[i, own] = 1
    labels_seen = got["label"].to_numpy()
    if not (labels_seen > 0).any():
        return ToxicityModel(voters, np.r_[np.zeros(voters.size), -5.0])
    return ToxicityModel(voters, fit_linear(votes, label_posteriors(votes, labels_seen)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic; without its text unless ``keep_text``.

    Null texts count as empty and are scored like any other.  An existing
    column ``score`` is replaced; an empty table stays empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array([model.score(t) for t in batch.column("text").to_pylist()], pa.float64())
            kept = batch if keep_text else batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, score], [*kept.schema.names, "score"])

    docs = docs.drop("score")
    schema = (docs if keep_text else docs.drop("text")).withColumn("score", F.lit(0.0)).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(run, schema)
