"""Cluster quality: cost, mean distance, contingency tables and label entropy.

Entropy is computed from the (cluster, label) contingency table, which Spark
builds with a map-side combined aggregation. A cluster holding most of the
rows therefore costs one row per label, never a task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mean_of(scored: DataFrame, column: str = "distance") -> tuple[int, float | None]:
    """(n, mean of ``column``) over the scored rows."""
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(column).alias("m")).head()
    return int(row["n"]), row["m"]


def contingency(scored: DataFrame, cluster_col: str = "cluster", label_col: str = "label") -> DataFrame:
    """(cluster, label, count) for every pair that occurs."""
    return scored.groupBy(cluster_col, label_col).agg(F.count(F.lit(1)).alias("count"))


def cluster_entropy(table: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """(cluster, size, entropy) from a contingency table; entropy in nats."""
    w = Window.partitionBy(cluster_col)
    p = F.col("count") / F.col("size")
    return (
        table.withColumn("size", F.sum("count").over(w))
        .groupBy(cluster_col)
        .agg(
            F.first("size").alias("size"),
            F.sum(F.when(F.col("count") > 0, -p * F.log(p)).otherwise(F.lit(0.0))).alias("entropy"),
        )
        .withColumn("entropy", F.greatest(F.col("entropy"), F.lit(0.0)))
    )


def weighted_entropy(table: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """One row (n, entropy): size-weighted mean of the cluster entropies."""
    per = cluster_entropy(table, cluster_col)
    return per.agg(
        F.sum("size").cast("long").alias("n"),
        (F.sum(F.col("size") * F.col("entropy")) / F.sum("size")).alias("entropy"),
    )


def cluster_members(table: DataFrame, cluster_col: str = "cluster", label_col: str = "label") -> DataFrame:
    """(cluster, labels): the distinct labels of each cluster, sorted.

    Built from the contingency table, so a cluster contributes one row per
    label it holds, however many rows it has.
    """
    return table.groupBy(cluster_col).agg(F.sort_array(F.collect_list(label_col)).alias("labels"))
