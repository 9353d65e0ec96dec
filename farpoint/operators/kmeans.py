"""K-means fitting.

Lloyd's iterations run as distributed sums, one pass over cached, packed rows
per iteration, from a k-means|| start (see ``lloyd``). The fitted centroids
come to the driver (k * d numbers) and are kept as a plain matrix, so the same
assignment code serves fitted, restarted and reloaded models.

Several models of the same rows, as in sweeps over k and restarts, are fitted
together: each pass serves all of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.assign import assign_nearest, tally_models
from farpoint.operators.lloyd import fit_models

CENTROIDS_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
])

# Settings the jobs use: 'default' is that of MLlib (20 iterations, 1e-4);
# 'tuned' tightens convergence for the chosen k.
DEFAULT = {"max_iter": 20, "tol": 1e-4}
TUNED = {"max_iter": 40, "tol": 1e-5}
# A fit that leaves a cluster empty is repeated with the next seed, so often at most.
MAX_FITS = 3


@dataclass
class KMeansFit:
    """A fitted model: centroids (k' x d) and how the fit went."""

    k: int
    centroids: np.ndarray
    seed: int
    max_iter: int
    tol: float
    iterations: int
    #: Entries of a sparse vector that are numbers; the others are mostly 0.
    numbers: int = 0
    #: Rows nearest to each centroid, once they were counted.
    sizes: list[int] = field(default_factory=list)
    #: Mean squared distance of the rows to their centroids, where ``fit_all`` measured it.
    cost: float | None = None

    @property
    def converged(self) -> bool:
        return self.iterations < self.max_iter

    def centroid_df(self, spark: SparkSession) -> DataFrame:
        rows = [(i, [float(v) for v in c]) for i, c in enumerate(self.centroids)]
        return spark.createDataFrame(rows, CENTROIDS_SCHEMA)

    def assign(self, df: DataFrame, features_col: str = "features", cluster_col: str = "cluster",
               distance_col: str = "distance", squared: bool = True) -> DataFrame:
        return assign_nearest(df, self.centroids, features_col, cluster_col, distance_col, squared, self.numbers)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def fit_partitions(df: DataFrame) -> int:
    """How many partitions an iterative job's rows get, without running ``df``.

    The session setting ``farpoint.fit.partitions`` fixes the number, which
    also fixes the order of a fit's sums. By default there is one for each
    core, and more where the tables read have over 8 MB for each: these are
    stored in columns and compressed, and grow many times as rows. Tables of
    many columns grow most, so from nine on, each further one lowers that size.
    """
    chosen = df.sparkSession.conf.get("farpoint.fit.partitions", None)
    if chosen:
        return int(chosen)
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    parts = 0
    for i in range(leaves.size()):
        size, columns = int(str(leaves.apply(i).stats().sizeInBytes())), leaves.apply(i).output().size()
        # A source of unknown size reports the largest number there is.
        if size < 1 << 60:
            parts += size * max(columns, 9) / (9 * (8 << 20))
    return max(default_parallelism(df.sparkSession), math.ceil(parts))


def prepare(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread and cache rows that an iterative job will read many times.

    The rows are dealt out evenly, so every iteration uses all cores. Nothing
    runs yet. The result is persisted in memory and on disk, so a lost
    executor recomputes only its own blocks.
    """
    return df.repartition(min_partitions or fit_partitions(df)).persist(StorageLevel.MEMORY_AND_DISK)


def fit_kmeans(df: DataFrame, k: int, max_iter: int = 20, tol: float = 1e-4, seed: int = 1,
               features_col: str = "features", init_steps: int = 2, numbers: int = 0) -> KMeansFit:
    """Fit Euclidean k-means on an array<double> or vector column.

    Every centroid is the nearest one of some row. A fit that leaves a cluster
    empty is repeated with the next seed; if the last still has one, as when
    there are fewer than k distinct points, its empty clusters are left out.
    That changes no row's nearest centroid.
    ``numbers`` is how many entries of a sparse vector are numbers. The fit
    has its clusters' sizes.
    """
    if k < 2:
        raise ValueError("k-means needs k >= 2")
    vec = df.select(features_col)
    for attempt in range(MAX_FITS):
        fit = fit_once(vec, features_col, k, max_iter, tol, seed + attempt, init_steps, numbers)
        found = fit.assign(vec, features_col).groupBy("cluster").count().orderBy("cluster").collect()
        if len(found) == len(fit.centroids):
            break
    fit.centroids, fit.sizes = fit.centroids[[r[0] for r in found]], [r[1] for r in found]
    return fit


def fit_once(vec: DataFrame, col: str, k: int, max_iter: int, tol: float, seed: int,
             init_steps: int = 2, numbers: int = 0) -> KMeansFit:
    """One fit, with all centroids it ended with, empty ones too."""
    return fit_together(vec, col, [(k, max_iter, tol, seed)], init_steps, numbers)[0]


def fit_together(vec: DataFrame, col: str, plan: list[tuple[int, int, float, int]], init_steps: int = 2,
                 numbers: int = 0) -> list[KMeansFit]:
    """``fit_once`` for each (k, max_iter, tol, seed) in ``plan``, with common passes over the rows."""
    found = fit_models(vec, col, plan, init_steps, numbers)
    return [KMeansFit(k, centroids, seed, max_iter, tol, iterations, numbers)
            for (k, max_iter, tol, seed), (centroids, iterations) in zip(plan, found)]


def fit_all(df: DataFrame, plan: list[tuple[int, int, float, int]], features_col: str = "features") -> list[KMeansFit]:
    """``fit_kmeans`` for each (k, max_iter, tol, seed) in ``plan``, with common passes over the rows."""
    done: dict[int, KMeansFit] = {}
    for attempt in range(MAX_FITS):
        waiting = [i for i in range(len(plan)) if i not in done]
        if not waiting:
            break
        fits = fit_together(df, features_col, [(*plan[i][:3], plan[i][3] + attempt) for i in waiting])
        # One row for each cluster of each model.
        tally = tally_models(df, [f.centroids for f in fits], features_col).orderBy("model", "cluster").collect()
        for number, (i, fit) in enumerate(zip(waiting, fits)):
            own = [r for r in tally if r["model"] == number]
            if len(own) == len(fit.centroids) or attempt == MAX_FITS - 1:
                fit.centroids, fit.sizes = fit.centroids[[r["cluster"] for r in own]], [r["rows"] for r in own]
                fit.cost = sum(r["squared"] for r in own) / sum(fit.sizes)
                done[i] = fit
    return [done[i] for i in range(len(plan))]


def prepare_vectors(df: DataFrame, array_col: str, keep: tuple[str, ...] = (),
                    vector_col: str = "vec") -> DataFrame:
    """Cache ``keep`` columns plus ``array_col`` as ``vector_col``, for fitting and scoring.

    They are cached as arrays, which Spark hands to Python many times faster than MLlib's dense vectors.
    Spark deals rows out by their stored form, on which a seed's model depends; that stays the vectors'.
    """
    dealt = df.select(*keep, array_to_vector(F.col(array_col)).alias(vector_col)).repartition(fit_partitions(df))
    return dealt.withColumn(vector_col, vector_to_array(vector_col)).persist(StorageLevel.MEMORY_AND_DISK)


def model_table(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """(cluster, size, centroid): the centroids with the rows of the fit that are nearest to them."""
    rows = [(i, size, c.tolist()) for i, (size, c) in enumerate(zip(fit.sizes, fit.centroids))]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def sparse_model_table(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """``model_table`` with the centroids as sparse vectors, for models with many category values."""
    rows = []
    for i, (size, c) in enumerate(zip(fit.sizes, fit.centroids)):
        at = np.flatnonzero(c)
        rows.append((i, size, Vectors.sparse(len(c), at.tolist(), c[at].tolist())))
    return spark.createDataFrame(rows, T.StructType([*MODEL_SCHEMA.fields[:2], T.StructField("centroid", VectorUDT())]))


def centroids_from_df(df: DataFrame) -> np.ndarray:
    """Centroid matrix from a (cluster, centroid) table, ordered by cluster."""
    rows = sorted(df.select("cluster", "centroid").collect(), key=lambda r: r["cluster"])
    return np.array([r["centroid"] for r in rows], dtype=np.float64)
