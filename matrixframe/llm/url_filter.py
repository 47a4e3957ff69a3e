"""Allowing and blocking pages by URL: given rules first, then a classifier for the rest.

The classifier is a logistic regression on hashed runs of letters of host and path, fitted on a
small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.llm.samples import about
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

#: What to do with a host, its subdomains and the paths that start so.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
RUN_LETTERS = 4
SLOTS = 1 << 14
#: The classifier is fitted on about as many URLs of each verdict.
TRAINING_URLS = 5_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies behind the first ``://``: the host in lower case (A to Z), and the path without query and fragment.

    Both are empty for a null and for a text without ``://``.
    """
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null; of equally long ones, the first by code points."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _runs(text: Column, kind: str) -> Column:
    padded = F.concat(F.lit("^" * (RUN_LETTERS - 1)), text, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - RUN_LETTERS + 1), lambda i: F.concat(F.lit(kind), F.substring(padded, i, F.lit(RUN_LETTERS))))


def with_runs(urls: DataFrame) -> DataFrame:
    return urls.withColumn("runs", F.concat(_runs(F.col("host"), "h"), _runs(F.col("path"), "p")))


def fit(labelled: DataFrame) -> PipelineModel | None:
    """Fit on rows ``(host, path, blocked)`` with 0 or 1; without both labels there is no classifier."""
    if labelled.select("blocked").distinct().count() < 2:
        return None
    steps = [
        HashingTF(numFeatures=SLOTS, binary=True, inputCol="runs", outputCol="slots"),
        LogisticRegression(featuresCol="slots", labelCol="blocked", maxIter=25, regParam=0.01),
    ]
    return Pipeline(stages=steps).fit(with_runs(labelled))


def judge(urls: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``block_score``, between 0 and 1, to rows with ``host`` and ``path``; 0 without a classifier."""
    if model is None:
        return urls.withColumn("block_score", F.lit(0.0))
    score = vector_to_array("probability")[1]
    return model.transform(with_runs(urls)).select(*urls.columns, score.alias("block_score"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page.

    Pages that a rule decides are the labelled ones; the classifier carries their verdicts over to the others.
    """
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path")))
    verdict = F.lit(None).cast("string")
    for rule, decision in RULES.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    pages = pages.withColumn("verdict", verdict)
    decided = {row.verdict: row["count"] for row in pages.where("verdict is not null").groupBy("verdict").count().collect()}
    sample = pages.limit(0)
    for decision, rows in decided.items():
        sample = sample.unionByName(about(pages.where(F.col("verdict") == decision), F.struct("host", "path", "page_id"), TRAINING_URLS, rows))
    labelled = stage_table(sample.select("host", "path", (F.col("verdict") == "block").cast("double").alias("blocked")), "labelled-urls")
    scored = judge(pages, fit(labelled))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "block_score")
