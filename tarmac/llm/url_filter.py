"""Which web addresses to keep: rules where they say so, a learned filter elsewhere.

A rule names a host and the beginning of a path.  Addresses that no rule fits
are judged by logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_dir, stored_model

ALLOW, BLOCK = "allow", "block"
# Labelled addresses of each verdict that a fit reads at most.
MAX_FIT_ROWS = 20_000
_GRAMS = (2, 3, 4)
_FEATURES = 1 << 16


@dataclass(frozen=True)
class Rule:
    """A verdict on a host and its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def parse_rules(text: str) -> list[Rule]:
    """Rules from lines such as ``block example.com/en/``; blank lines and those that begin with # are skipped."""
    lines = [line.split() for line in text.splitlines() if line.strip() and not line.lstrip().startswith("#")]
    rules = [(verdict, *address.partition("/")) for verdict, address in lines]
    if wrong := {r[0] for r in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"rules begin with {ALLOW} or {BLOCK}, not {', '.join(sorted(wrong))}")
    return [Rule(verdict, host.lower(), slash + path) for verdict, host, slash, path in rules]


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host, in lower case, and path of an address; both are empty without a ``://``."""
    whole = F.coalesce(F.col(url).cast("string"), F.lit(""))
    at = F.locate("://", whole)
    rest = F.when(at > 0, F.substring(whole, at + 3, F.length(whole))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null; of two equally long ones, that with the longer host."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of both parts, marked by part; the ends of the host and the path's end are characters too."""
    def grams(part: str, text: Column, n: int) -> Column:
        # A look-ahead finds overlapping n-grams in one pass.
        return F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), F.lit(1)), lambda g: F.concat(F.lit(part), g))

    parts = {"h": F.concat(F.lit("^"), host, F.lit("$")), "p": F.concat(path, F.lit("$"))}
    return F.concat(*[grams(part, text, n) for part, text in parts.items() for n in _GRAMS])


def train(labelled: DataFrame, max_rows: int = MAX_FIT_ROWS) -> PipelineModel | None:
    """Filter fitted to ``labelled`` (host, path, verdict), or None if there is nothing to learn from.

    Each address counts once per verdict.  Of either verdict, the fit reads at most
    ``max_rows`` addresses, drawn by a hash, and both weigh the same in all.
    """
    shared_dir(labelled.sparkSession)
    known = labelled.select("host", "path", "verdict").distinct()
    drawn = [known.where(F.col("verdict") == v).orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_rows) for v in (ALLOW, BLOCK)]
    drawn = drawn[0].unionByName(drawn[1]).checkpoint()
    sizes = {r["verdict"]: r["count"] for r in drawn.groupBy("verdict").count().collect()}
    if not sizes:
        return None
    share = F.when(F.col("verdict") == BLOCK, F.lit(1.0 / sizes.get(BLOCK, 1))).otherwise(F.lit(1.0 / sizes.get(ALLOW, 1)))
    hashing = HashingTF(numFeatures=_FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    rows = hashing.transform(drawn.select(_grams(F.col("host"), F.col("path")).alias("_grams"), share.alias("_weight"),
                                          (F.col("verdict") == BLOCK).cast("double").alias("_label")))
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", predictionCol="_predicted",
                                    probabilityCol="_probability", rawPredictionCol="_raw", regParam=1e-4, maxIter=50)
    return PipelineModel([hashing, stored_model(labelled.sparkSession, regression.fit(rows))])


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, id_column: str = "page_id") -> DataFrame:
    """Verdict on the ``url`` of every row of ``pages``.

    Columns: the id, host, path, rule (host and path of the longest that fits,
    else null), verdict, and score, the learned probability that the address
    should be blocked; it decides where no rule fits.  ``labelled`` (url,
    verdict) is what the filter learns from.  By default that is what the
    rules say about ``pages``, so the filter carries their drift on to hosts
    that they don't name.

    Null urls and those without ``://`` have an empty host and path.  If there
    is nothing to learn from, scores are null and what no rule fits is
    allowed.  Repeated rows are judged alike, other columns are not read, and
    an empty table gives an empty result.
    """
    host, path = host_and_path()
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("_found", fitting_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        known = ruled.where("_found is not null").select("host", "path", "_found.verdict")
    else:
        known = labelled.select(host.alias("host"), path.alias("path"), "verdict")
    model = train(known)
    if model is None:
        scored = ruled.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model.transform(ruled.withColumn("_grams", _grams(F.col("host"), F.col("path")))).withColumn(
            "score", vector_to_array("_probability")[1])
    learned = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(id_column, "host", "path", F.col("_found.rule").alias("rule"),
                         F.coalesce("_found.verdict", learned).alias("verdict"), "score")
