"""Shared steps of the jobs: feature preparation, scoring and sweeps."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.assign import tally_models
from farpoint.operators.kmeans import MAX_FITS, fit_together
from farpoint.workspace import ArtifactStore

# Seed used when the caller gives none; any seed is valid for k-means, this
# one only makes repeated runs comparable.
DEFAULT_SEED = 42
# How many models are measured at the same time (session setting, default 4).
# Each takes a few short jobs; a few at once keep the executors busy.
SWEEP_PARALLEL_CONF = "farpoint.sweep.parallel"
DEFAULT_SWEEP_PARALLEL = 4


def sweep_parallelism(spark: SparkSession) -> int:
    value = spark.conf.get(SWEEP_PARALLEL_CONF, None)
    return max(1, int(value)) if value else DEFAULT_SWEEP_PARALLEL


def run_parallel(tasks: list[Callable[[], dict]], parallel: int) -> list[dict]:
    """Run independent Spark jobs from driver threads, results in task order."""
    if parallel <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallel, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


SWEEP_COST_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("setting", T.StringType()),
    T.StructField("cost", T.DoubleType()),
])
SWEEP_DISTANCE_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("setting", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])
SWEEP_ENTROPY_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("entropy", T.DoubleType()),
])
FIT_LOG_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("setting", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("clusters", T.IntegerType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("tol", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])


#: What a sweep can score, from sums over (cluster, label): see ``sweep``.
SCORES = ("cost", "distance", "entropy")


def sweep(
    spark: SparkSession,
    prepared: DataFrame,
    plan: list[tuple[int, str, int, float]],
    score: str,
    store: ArtifactStore,
    seed: int = DEFAULT_SEED,
    features_col: str = "features",
    label_col: str | None = None,
    numbers: int = 0,
) -> list[dict]:
    """Fit one model per (k, setting, max_iter, tol) and score all of them in one pass.

    ``prepared`` holds a cached vector column (see ``prepare_vectors``) that
    all fits share. The score is the mean squared distance to the nearest
    centroid (``cost``), the mean ``distance``, or the label ``entropy`` of
    the clusters, weighted by their sizes. Fits that leave a cluster empty are
    repeated with the next seed, as in ``fit_kmeans``; each further pass
    measures only those. Writes the centroids of each fit as
    ``centroids_k{k}_{setting}``, its label counts, and ``fits``. Returns
    dicts with k, setting and score, in the order of ``plan``.
    """
    if score not in SCORES:
        raise ValueError(f"score must be one of {', '.join(SCORES)}")
    results: dict[int, dict] = {}
    for attempt in range(MAX_FITS):
        waiting = [i for i in range(len(plan)) if i not in results]
        if not waiting:
            break
        fits = fit_together(prepared, features_col, [(plan[i][0], *plan[i][2:], seed + attempt) for i in waiting],
                            numbers=numbers)
        tally = store.write(tally_models(prepared, [f.centroids for f in fits], features_col, label_col, numbers),
                            f"tally_{attempt}")
        # One row for each cluster of each model.
        share = F.col("rows") / F.sum("rows").over(Window.partitionBy("model", "cluster"))
        clusters = tally.withColumn("spread", -F.col("rows") * F.log(share)).groupBy("model", "cluster").agg(
            *(F.sum(c).alias(c) for c in ("rows", "squared", "distance", "spread"))).orderBy("model", "cluster").collect()
        for number, (i, fit) in enumerate(zip(waiting, fits)):
            own = [r for r in clusters if r["model"] == number]
            if len(own) < len(fit.centroids) and attempt < MAX_FITS - 1:
                continue
            fit.centroids, fit.sizes = fit.centroids[[r["cluster"] for r in own]], [r["rows"] for r in own]
            total = sum(r[{"cost": "squared", "distance": "distance", "entropy": "spread"}[score]] for r in own)
            k, setting, max_iter, tol = plan[i]
            store.write(fit.centroid_df(spark), f"centroids_k{k}_{setting}")
            results[i] = {"k": k, "setting": setting, "seed": fit.seed, "clusters": len(own), "iterations": fit.iterations,
                          "max_iter": max_iter, "tol": tol, "score": max(total / sum(fit.sizes), 0.0)}
    found = [results[i] for i in range(len(plan))]
    store.write_rows(found, "fits", FIT_LOG_SCHEMA)
    return found


def k_range(start: int, stop: int, step: int) -> list[int]:
    """start, start + step, ..., stop (inclusive)."""
    return list(range(start, stop + 1, step))



