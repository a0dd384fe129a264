"""Allow or block URLs by rules, and by a trained model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path, fitted
on a small table of labelled URLs.  All steps are DataFrame operations inside the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.llm.line_dedup import lower_ascii
from logwright.session import scratch_folder

GRAMS = (3, 4, 5)
BUCKETS = 1 << 13
#: Most labelled URLs used for fitting, chosen by hash.
MOST_LABELLED = 20_000


class Rule(NamedTuple):
    """Applies to a host and its subdomains for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _split(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty without ``://``."""
    return urls.withColumns({"host": lower_ascii(_split(F.col("url"), 1)), "path": _split(F.col("url"), 2)})


def rule_for(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}")
        found = F.when(host & F.col("path").startswith(rule.path), F.lit(value(rule))).otherwise(found)
    return found


def _of_length(text: Column, n: int) -> Column:
    """All runs of ``n`` characters of a text, or the whole of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))


def character_grams(text: Column) -> Column:
    """Character n-grams of a text between its marked ends."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(F.array(*(_of_length(marked, n) for n in GRAMS)))


def _features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", character_grams(F.concat("host", "path")))
    return HashingTF(binary=True, numFeatures=BUCKETS, inputCol="grams", outputCol="features").transform(grams)


def fit(labelled: DataFrame):
    """Fit the model on ``url`` and ``blocked`` (0 or 1); None unless both labels occur."""
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("label"))
    rows = rows.distinct().orderBy(F.xxhash64("url"), "url").limit(MOST_LABELLED)
    if rows.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(maxIter=30, regParam=0.001, probabilityCol="", rawPredictionCol="", predictionCol="is_blocked")
    model = model.fit(_features(with_host_and_path(rows)).select("features", "label"))
    # As read back, a model has no link to the data and the run that it was fitted in.
    path = scratch_folder(labelled.sparkSession, "url-filter")
    model.save(path)
    return LogisticRegressionModel.load(path)


def judge(urls: DataFrame, rules: list[Rule], model) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    The longest fitting rule decides, the first given of equally long ones last.  Without
    one the model does, and without a model the URL is allowed.  A null URL has an empty
    host and path and is judged like any other.  Columns of these names are replaced.
    """
    own = [f"`{c}`" for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    found = with_host_and_path(urls.select(F.struct(*own).alias("own"), "url"))
    found = found.withColumn("rule", rule_for(rules, lambda r: r.host + r.path))
    if model is None:
        judged = F.lit("allow")
    else:
        found = model.transform(_features(found))
        judged = F.when(F.col("is_blocked") == 1, "block").otherwise("allow")
    verdict = F.coalesce(rule_for(rules, lambda r: r.verdict), judged)
    return found.select("own.*", "host", "path", "rule", verdict.alias("verdict"))
