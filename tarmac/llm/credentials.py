"""Secrets in text, found alone or by linking the parts of a credential.

Strong patterns are reported wherever they occur.  Weak ones, such as a random
looking word, a user name or a service address, mean little alone; they are
reported only if a part of another role lies close by: an identifier, a secret
or an endpoint.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.spans import matches
from tarmac.session import shared_dir

_VALUE = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
PATTERNS = {
    "assign": _VALUE + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
    "identifier": r"(?i:\b(?:user(?:name)?|login|account|client_id))[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}+",
    "opaque": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "endpoint": r"\b(?:https?|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]++",
}
SIGNS = {"assign": (":", "="), "access": ("AKIA",), "identifier": (":", "="), "endpoint": ("://",)}
KINDS = list(PATTERNS)
STRONG = KINDS[:3]
ROLES = ("identifier", "secret", "endpoint")
# Characters between parts that belong together.
SCOPE = 200


def _role() -> Column:
    return F.when(F.col("kind").isin("access", "identifier"), "identifier").when(F.col("kind") == "endpoint", "endpoint").otherwise("secret")


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak ``parts`` (row, kind, role, start, end, ...) with a part of another role within ``scope`` characters.

    The distance is the text between two parts, however long they are.  Parts
    that overlap are one find seen in several ways, such as an address with a
    hash in it, and don't confirm each other.  Only the existence of a partner
    counts, so no pairs are formed: for each role, the furthest end among the
    parts before and the first start among those after tell whether one is near.
    """
    every = Window.partitionBy("row")
    so_far = every.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") >= F.max("end").over(so_far), F.lit(True))
    parts = parts.withColumn("_apart", apart.cast("int")).withColumn(
        "_find", F.sum("_apart").over(every.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = every.orderBy("_find").rangeBetween(Window.unboundedPreceding, -1)
    after = every.orderBy("_find").rangeBetween(1, Window.unboundedFollowing)

    def near(role: str) -> Column:
        own = F.col("role") == role
        gaps = (F.col("start") - F.max(F.when(own, F.col("end"))).over(before), F.min(F.when(own, F.col("start"))).over(after) - F.col("end"))
        return ~own & reduce(or_, [F.coalesce(gap <= scope, F.lit(False)) for gap in gaps])

    return parts.withColumn("_near", reduce(or_, map(near, ROLES))).where(
        F.col("_near") & ~F.col("kind").isin(STRONG)).drop("_near", "_apart", "_find")


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text), and one row without a kind per document.

    Columns: row, doc_id, text_hash, kind, start, end.  An assigned value
    counts from 12 characters.  Null and empty texts have no spans; repeated
    rows have theirs each; other columns are not read; an empty table gives an
    empty result.
    """
    shared_dir(docs.sparkSession)
    value = F.regexp_replace("value", "^" + _VALUE, "")
    found = matches(docs, PATTERNS, SIGNS).where(
        F.col("kind").isNull() | (F.col("kind") != "assign") | (F.length(value) >= 12)).select(
        "row", "doc_id", "text_hash", "kind", "start", "end", _role().alias("role")).checkpoint()
    strong = found.where(F.col("kind").isNull() | F.col("kind").isin(STRONG))
    return strong.unionByName(linked(found.where("kind is not null"), scope)).drop("role")
