"""Judging page addresses: listed hosts and paths first, a learnt model for the rest.

The model is a logistic regression on hashed character n-grams of the host and
the path.  It learns from a small table of addresses with verdicts: judged by hand,
or a sample of those that rules judge, whose taste it then carries on to the rest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM = 4
FEATURES = 1 << 14


class Rule(NamedTuple):
    """Fits its host and that host's subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of the address,
    without query and fragment; both are empty where it is null or has no
    ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    return pages.withColumns(
        {"host": F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), "path": F.regexp_extract(url, parts, 2)}
    )


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of
    ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        value = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def labels_from_rules(pages: DataFrame, rules: list[Rule], url_col: str = "url", most_rows: int = 2_000) -> DataFrame:
    """A table to learn from: at most ``most_rows`` distinct addresses of
    ``pages`` that ``rules`` judge, each with its ``verdict``, chosen by a hash."""
    judged = split_url(pages.select(url_col), url_col).select(url_col, matching_rule(rules)["verdict"].alias("verdict"))
    found = judged.where("verdict IS NOT NULL").distinct()
    return found.orderBy(F.xxhash64(url_col), url_col).limit(most_rows)


def _grams() -> Column:
    """Character n-grams of the host and of the path, told apart by a mark."""

    def of(text: Column, mark: str) -> Column:
        marked = F.concat(F.lit(mark), text, F.lit(mark))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (GRAM - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(marked, i, F.lit(GRAM))))

    return F.concat(of(F.col("host"), "<"), of(F.col("path"), ">"))


def _features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(urls.withColumn("_grams", _grams())).drop("_grams")


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, url_col: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score``, the model's probability that the address should be blocked.

    ``labelled`` is the small table to learn from: an address in ``url_col``
    and a ``verdict``, allow or block.  If it has one kind of verdict only, the
    model gives that one; if it is empty, allow.
    """
    examples = split_url(labelled.where("verdict IN ('allow', 'block')"), url_col)
    examples = examples.select("host", "path", (F.col("verdict") == "block").cast("double").alias("_label"))
    kinds = [r["_label"] for r in examples.select("_label").distinct().collect()]
    judged = split_url(pages, url_col)
    if len(kinds) == 2:
        learner = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                                     rawPredictionCol="_raw", predictionCol="_prediction", regParam=0.001, maxIter=30)
        model = learner.fit(_features(examples))
        judged = model.transform(_features(judged)).withColumn("block_score", vector_to_array("_probability")[1])
        judged = judged.drop("_features", "_raw", "_probability", "_prediction")
    else:
        judged = judged.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    learnt = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    listed = judged.withColumn("_listed", matching_rule(rules))
    return listed.withColumns(
        {"rule": F.col("_listed.rule"), "verdict": F.coalesce("_listed.verdict", learnt)}
    ).drop("_listed")
