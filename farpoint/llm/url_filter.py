"""Allow or block pages by their address.

Editors' rules decide for whole domains and paths. For addresses that no rule
fits, a logistic regression on hashed character n-grams of host and path
decides. It is trained on a small table of labelled addresses; by default
these are addresses of the same pages on which a rule has decided.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.core import store, table

ALLOW, BLOCK = "allow", "block"

#: Rules as host and path, with their verdict. A rule holds for its host and all subdomains.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

#: Most labelled addresses that the model learns from.
LABELLED = 20_000
#: Characters in an n-gram, and slots that the n-grams of host and of path are hashed to.
GRAM = 3
SLOTS = 1 << 14

_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of an address; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _ASCII_UPPER, _ASCII_LOWER), F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. The rules are few enough to be tried one after the other."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + of_path)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _grams() -> list[Transformer]:
    """Hashed n-grams of host and path, as one sparse vector."""
    stages: list[Transformer] = []
    for part in ("host", "path"):
        stages += [NGram(n=GRAM, inputCol=f"{part}_letters", outputCol=f"{part}_grams"),
                   HashingTF(numFeatures=SLOTS, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_slots")]
    return [*stages, VectorAssembler(inputCols=["host_slots", "path_slots"], outputCol="grams")]


def _letters(df: DataFrame) -> DataFrame:
    """Characters of host and path, with a mark at both ends."""
    def letters(part: str) -> Column:
        return F.split(F.concat(F.lit("^"), F.col(part), F.lit("$")), "")

    return df.withColumn("host_letters", letters("host")).withColumn("path_letters", letters("path"))


@dataclass
class UrlModel:
    """A trained model, or the one label that all examples had."""

    model: LogisticRegressionModel | None
    only: float

    def blocked(self, df: DataFrame) -> DataFrame:
        """``df`` (key, host, path) with ``blocked``, the probability that an address should be blocked."""
        if self.model is None:
            return df.withColumn("blocked", F.lit(self.only))
        scored = PipelineModel([*_grams(), self.model]).transform(_letters(df))
        return scored.select(*df.columns, vector_to_array("probability")[1].alias("blocked"))


def train(labelled: DataFrame) -> UrlModel:
    """Learn from addresses (host, path) with a ``label``, 1 for those to block.

    With one kind of label only, the model always answers with it; with no
    address at all, it blocks nothing.
    """
    found = [r[0] for r in labelled.select(F.col("label").cast("double")).distinct().collect()]
    if len(found) < 2:
        return UrlModel(None, found[0] if found else 0.0)
    grams = PipelineModel(_grams()).transform(_letters(labelled)).select("grams", F.col("label").cast("double").alias("label"))
    learner = LogisticRegression(featuresCol="grams", labelCol="label", regParam=1e-3, maxIter=50)
    return UrlModel(learner.fit(grams), 0.0)


def labelled_by_rules(addresses: DataFrame, rules: dict[str, str], most: int = LABELLED) -> DataFrame:
    """Up to ``most`` different addresses on which a rule has decided, with that label.

    They are the first in the order of a hash, so the same table gives the same examples.
    """
    decided = addresses.where(F.col("rule").isNotNull()).select("host", "path", "rule").distinct()
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    return decided.orderBy(F.xxhash64("host", "path"), "host", "path").limit(most).select(
        "host", "path", F.col("rule").isin(blocking).cast("double").alias("label"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """id, host, path, rule and verdict of every page.

    ``labelled`` has host, path and label (1: block). Without it, the rules
    label addresses of ``pages``. An address that is null or no URL has an
    empty host and path, which the model judges like all others. Every row
    is kept; an empty table gives no rows.
    """
    host, path = host_and_path(F.col(url_col))
    addresses = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn(
        "rule", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = store(pages.sparkSession, "url_filter").write(labelled_by_rules(addresses, rules), "labelled")
    scored = train(labelled).blocked(addresses)
    by_rule = F.create_map(*(F.lit(v) for pair in rules.items() for v in pair))[F.col("rule")]
    return scored.select("id", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("blocked") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "blocked")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, with ``blocked``, the model's probability, beside the verdict."""
    return judge_urls(table(spark, data_dir, "pages"), RULES).withColumnRenamed("id", "page_id")
