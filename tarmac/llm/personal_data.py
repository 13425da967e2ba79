"""Personal data in text: generous candidates, judged by boosted trees.

Patterns propose spans that may overlap.  Those with a sound format (a card
number's check digit, an address's parts) are certain and always reported.
The others may still be private: a mistyped card number, a phone number
without its country code, an address written out in words.  Boosted trees
learn from all candidates of the corpus how certain ones look by format and
context, leaving out the check itself, and a threshold calibrated on
candidates with a known outcome decides which doubtful ones are reported too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.boosting import BoostedTrees, boost
from tarmac.llm.spans import listed, matches, replace_spans
from tarmac.session import shared_dir

# A run of characters that can begin an address can only match from its start
# or from the end of the last match; saying so spares attempts inside it.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "written_email": rf"(?<![{_LOCAL}])[{_LOCAL}]++\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "local_phone": r"(?=[(0-9])(?<![0-9+.-]|[0-9]\x20)\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9-]|[\x20.][0-9])",
}
SIGNS = {"email": ("@",), "phone": ("+",), "written_email": ("(at)", "[at]")}
KINDS = list(PATTERNS)
CERTAIN = KINDS[:4]
# Share of true ones among the candidates above the threshold.
PRECISION = 0.98
_WORDS = r"(?i)(?:mail|contact|phone|tel|call|mobile|fax|card|visa|pay|account|host|server|address|\bip\b)"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    ones = F.split(F.reverse(digits), "")
    doubled = F.transform(ones, lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        d.try_cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _sound() -> Column:
    """Whether a candidate passes the check of its kind."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(F.col("kind") == "email", True)
            .when(F.col("kind") == "ip", F.col("value").rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(F.col("kind") == "card", n.between(12, 19) & F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
            .when(F.col("kind") == "phone", n.between(9, 15)).otherwise(False))


def _features() -> dict[str, Column]:
    """Format and context in few values each, so that their combinations are bounded."""
    value = F.col("value")
    family = F.when(F.col("kind").endswith("email"), 0).when(F.col("kind") == "ip", 1).when(F.col("kind") == "card", 2).otherwise(3)
    return {
        "family": family,
        "digits": F.when(family == 0, 0).otherwise(F.least(F.length(F.regexp_replace("value", "[^0-9]", "")), F.lit(20))),
        "breaks": F.least(F.length(F.regexp_replace("value", r"[^\x20().@-]", "")), F.lit(7)),
        "grouped": value.rlike(r"^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}$|[0-9]{3,4}[\x20.-][0-9]{4}$").cast("int"),
        "named": F.col("before").rlike(_WORDS).cast("int"),
        "attached": (F.col("before").rlike(r"[A-Za-z0-9_=/.-]$") | F.col("after").rlike("^[A-Za-z0-9_=/-]")).cast("int"),
    }


def candidates(docs: DataFrame) -> DataFrame:
    """All candidate spans of ``docs`` with features and ``certain``; see ``spans.matches`` for the other columns."""
    return matches(docs, PATTERNS, SIGNS).withColumns(_features()).withColumn("certain", _sound()).drop("value", "before", "after")


def fit(found: DataFrame) -> tuple[BoostedTrees, float]:
    """Trees and threshold from every candidate whose kind has a check.

    Candidates are counted per feature pattern in Spark; the patterns are at
    most a few thousand.  The trees see the documents of even text hash, the
    threshold those of odd: it is the lowest probability above which at least
    ``PRECISION`` of the candidates pass their check, or more than 1 if none is.
    """
    names = list(_features())
    odd = F.pmod("text_hash", F.lit(2)).alias("odd")
    rows = found.where(F.col("kind").isin(CERTAIN)).groupBy(*names, odd).agg(
        F.count_if("certain").alias("good"), F.count(F.lit(1)).alias("total")).orderBy(*names, "odd").collect()
    data = {n: np.array([r[n] for r in rows], dtype=np.int64) for n in [*names, "odd", "good", "total"]}
    part = lambda k: ({n: data[n][data["odd"] == k] for n in names}, data["good"][data["odd"] == k], data["total"][data["odd"] == k])
    model = boost(*part(0))
    x, good, total = part(1)
    if not len(total):
        return model, 2.0
    p = model.predict(x)
    order = np.argsort(-p)
    precise = np.cumsum(good[order]) >= PRECISION * np.cumsum(total[order])
    # Patterns of equal probability stand or fall together.
    precise &= np.r_[p[order][1:] != p[order][:-1], True]
    return model, float(p[order][np.flatnonzero(precise)[-1]]) if precise.any() else 2.0


def personal_spans(docs: DataFrame) -> DataFrame:
    """Candidates of ``docs`` (doc_id, text) that are personal data, and one row without a kind per document.

    Columns: row, doc_id, text_hash, kind, start, end, certain.  Null and
    empty texts have no spans; repeated rows have theirs each; other columns
    are not read; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    found = candidates(docs).checkpoint()
    model, threshold = fit(found)
    kept = F.col("kind").isNull() | F.col("certain") | (model.column() >= threshold)
    return found.where(kept).select("row", "doc_id", "text_hash", "kind", "start", "end", "certain")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span replaced by its kind, see ``spans.replace_spans``."""
    return replace_spans(docs, personal_spans(docs.select("doc_id", "text")))
