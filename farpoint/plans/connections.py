"""Jobs over typed connection records (``conn_records``).

Three groups:

* profiles and encodings: label counts, family roll-up, feature moments,
  z-scores, frequency indexes and one-hot vectors;
* a **label-centroid model**, which needs no fitting: each label's mean
  z-scored vector is a centroid, and every record goes to its nearest one.
  It gives fixed, checkable inputs to the distance, cost, entropy and
  threshold operators;
* k-means models: the mixed detector (numerics plus drop-last one-hot
  categoricals, all divided by their sample deviations, k=180), restarts,
  sweeps over k, a 3-D projection for inspection, and a frozen detector that
  scores later records.
"""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from farpoint.functions.expressions import all_present, double_array, label_key, normalise_category
from farpoint.operators import evaluate, outliers
from farpoint.operators.assign import MAX_CENTROID_VALUES, assign_nearest
from farpoint.operators.detector import FrozenDetector
from farpoint.operators.encoding import CategoryEncoder, frequency_index
from farpoint.operators.kmeans import (
    DEFAULT,
    TUNED,
    fit_all,
    fit_kmeans,
    model_table,
    prepare,
    prepare_vectors,
)
from farpoint.operators.sampling import bernoulli_sample, project, projection_matrix
from farpoint.operators.scaling import UnitStdScaler, ZScoreScaler
from farpoint.operators.sparse import SparseFeatures
from farpoint.plans.common import (
    DEFAULT_SEED,
    SWEEP_COST_SCHEMA,
    SWEEP_ENTROPY_SCHEMA,
    k_range,
    persist,
    sweep,
)
from farpoint.sources.tables import (
    CATEGORICAL_COLUMNS,
    DOUBLE_COLUMNS,
    NUMERIC_COLUMNS,
    read_table,
)
from farpoint.workspace import ArtifactStore

# Records that start before this instant fit the frozen detector; the rest
# are scored with it.
HOLDOUT_START = datetime(2025, 2, 24, tzinfo=timezone.utc)


def kept_connections(df: DataFrame, require_categories: bool = False) -> DataFrame:
    """Records whose 38 numerics are present and not NaN, with ``features``
    (the numerics as doubles) and ``label_key`` (trimmed, one dot removed).

    With ``require_categories`` a null categorical also drops the record,
    and the categoricals are trimmed and lower-cased in place.
    """
    cond = all_present(NUMERIC_COLUMNS, DOUBLE_COLUMNS)
    if require_categories:
        for c in CATEGORICAL_COLUMNS:
            cond = cond & F.col(c).isNotNull()
    out = df.where(cond)
    if require_categories:
        for c in CATEGORICAL_COLUMNS:
            out = out.withColumn(c, normalise_category(c))
    return out.withColumn("features", double_array(NUMERIC_COLUMNS)).withColumn(
        "label_key", label_key("label"))


def connection_rows(spark: SparkSession, data_dir: str, require_categories: bool = False) -> DataFrame:
    return kept_connections(read_table(spark, data_dir, "conn_records"), require_categories)


# ---------------------------------------------------------------- profiles

def connection_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label key, most frequent first; every record counts."""
    df = read_table(spark, data_dir, "conn_records")
    return (df.groupBy(label_key("label").alias("label")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("label")))


def label_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label keys with their attack family (null when the lookup has none)
    and record counts. Counts are aggregated before the lookup join, so the
    join sees one row per label."""
    counts = connection_label_counts(spark, data_dir)
    families = read_table(spark, data_dir, "attack_families")
    return (counts.join(families, "label", "left")
            .select("label", "family", "count")
            .orderBy(F.desc("count"), F.asc("label")))


def connection_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature: n, sum, sum of squares, mean and population deviation."""
    df = connection_rows(spark, data_dir)
    x = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(NUMERIC_COLUMNS)):
        aggs += [F.sum(x[i]).alias(f"s{i}"), F.sum(x[i] * x[i]).alias(f"q{i}"),
                 F.avg(x[i]).alias(f"m{i}"), F.stddev_pop(x[i]).alias(f"p{i}")]
    stack = ", ".join(f"'{name}', {i}, s{i}, q{i}, m{i}, p{i}" for i, name in enumerate(NUMERIC_COLUMNS))
    return (df.agg(*aggs)
            .selectExpr("n", f"stack({len(NUMERIC_COLUMNS)}, {stack}) "
                             "as (feature, pos, sum, sum_sq, mean, std_pop)")
            .select("feature", F.col("pos").cast("int"), "n", "sum", "sum_sq", "mean",
                    F.greatest(F.col("std_pop"), F.lit(0.0)).alias("std_pop")))


def connection_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id, the 38 numerics as one double array, and the stored label."""
    return connection_rows(spark, data_dir).select("conn_id", "features", "label")


def connection_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id and the z-scored numerics (population deviation)."""
    df = connection_rows(spark, data_dir)
    scaler = ZScoreScaler.fit(df, NUMERIC_COLUMNS)
    return scaler.transform(df, "features", "z").select("conn_id", "z")


def category_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, value, count, idx) for the normalised categoricals of all records."""
    df = read_table(spark, data_dir, "conn_records")
    norm = df.select(*[normalise_category(c).alias(c) for c in CATEGORICAL_COLUMNS])
    return frequency_index(norm, CATEGORICAL_COLUMNS).select(
        "column", "value", F.col("count").cast("long"), "idx")


def mixed_input(kept: DataFrame, key_cols: tuple = ("conn_id",)) -> DataFrame:
    """The columns the mixed and frozen encodings read, for caching."""
    cols = list(dict.fromkeys([*key_cols, "label", "label_key", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]))
    return kept.select(*cols)


def mixed_encoder(kept: DataFrame) -> CategoryEncoder:
    """Drop-last one-hot encoder indexed by frequency over the kept records."""
    return CategoryEncoder.fit_frequency(kept, CATEGORICAL_COLUMNS, drop_last=True)


def one_hot_drop_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id and the drop-last indicator vector of each categorical."""
    kept = connection_rows(spark, data_dir, require_categories=True)
    enc = mixed_encoder(kept)
    return kept.select("conn_id", *[enc.vector(c).alias(f"{c}_vec") for c in CATEGORICAL_COLUMNS])


def mixed_unscaled(kept: DataFrame, enc: CategoryEncoder) -> tuple[DataFrame, list[str]]:
    """Add ``features``: 38 numerics then the drop-last indicators."""
    numerics = F.array(*[F.col(c).cast("double") for c in NUMERIC_COLUMNS])
    names = [*NUMERIC_COLUMNS, *(n for c in CATEGORICAL_COLUMNS for n in enc.names(c))]
    return kept.withColumn("features", F.concat(numerics, *map(enc.vector, CATEGORICAL_COLUMNS))), names


def mixed_features(kept: DataFrame) -> tuple[DataFrame, CategoryEncoder, UnitStdScaler]:
    """Encode, assemble and divide every entry by its sample deviation."""
    enc = mixed_encoder(kept)
    unscaled, names = mixed_unscaled(kept, enc)
    scaler = UnitStdScaler.fit(unscaled, names)
    return scaler.transform(unscaled), enc, scaler


def mixed_vectors(kept: DataFrame, keep: list[str]) -> tuple[DataFrame, CategoryEncoder, UnitStdScaler]:
    """``keep`` and ``vec``: the features of ``mixed_features`` as sparse vectors, for fitting and scoring."""
    layout = SparseFeatures(NUMERIC_COLUMNS, mixed_encoder(kept))
    scaler = UnitStdScaler.fit(layout.vectors(kept, []), layout.names, "vec")
    return layout.vectors(kept, keep, scaler.stds), layout.encoder, scaler


def mixed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id and the scaled mixed feature vector."""
    kept = connection_rows(spark, data_dir, require_categories=True)
    scaled, _, _ = mixed_features(kept)
    return scaled.select("conn_id", F.col("scaled").alias("features"))


def random_projection_3d(spark: SparkSession, data_dir: str, matrix=None, seed: int = 7) -> DataFrame:
    """conn_id and x, y, z: the unscaled numerics times a row-normalised matrix.

    ``matrix`` is a 38 x 3 array; by default a seeded Gaussian one.
    """
    from farpoint.operators.sampling import normalise_rows
    m = projection_matrix(len(NUMERIC_COLUMNS), 3, seed) if matrix is None else normalise_rows(matrix)
    df = connection_rows(spark, data_dir)
    return df.select("conn_id", *project(F.col("features"), m))


def bernoulli_row_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable 5% Bernoulli sample of all records, all columns kept."""
    df = read_table(spark, data_dir, "conn_records")
    return bernoulli_sample(df, fraction, seed, ["conn_id"])


# ---------------------------------------------------- label-centroid model

@dataclass
class LabelCentroidModel:
    scaler: ZScoreScaler
    keys: list[str]
    centroids: np.ndarray
    rows: DataFrame  # conn_id, label, z

    def score(self, rows: DataFrame) -> DataFrame:
        """conn_id, label, cluster and sq_distance of ``rows``."""
        return assign_nearest(rows, self.centroids, "z", "cluster", "sq_distance").drop("z")

    @property
    def scored(self) -> DataFrame:
        return self.score(self.rows)


def label_centroid_model(spark: SparkSession, data_dir: str) -> LabelCentroidModel:
    """Centroids = mean z-scored vector per label key, numbered by key.

    Three passes over the records (statistics, label means, scoring) and no
    cache: nothing here iterates, so re-reading scales better than holding
    the table. The per-label means are one aggregation combined map-side, so
    a label holding most records costs one partial row per partition.
    """
    kept = kept_connections(read_table(spark, data_dir, "conn_records", spread=True)).select(
        "conn_id", "label_key", "features")
    scaler = ZScoreScaler.fit(kept, NUMERIC_COLUMNS)
    z = scaler.transform(kept, "features", "z")
    d = len(NUMERIC_COLUMNS)
    means = z.groupBy("label_key").agg(*[F.avg(F.col("z")[i]).alias(f"c{i}") for i in range(d)])
    # The centroids travel with the tasks, so only their memory limits how many there can be.
    most = MAX_CENTROID_VALUES // d
    rows = means.orderBy("label_key").limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} label keys; their centroids are too large to travel with the tasks")
    keys = [r["label_key"] for r in rows]
    cents = np.array([[r[f"c{i}"] for i in range(d)] for r in rows], dtype=np.float64)
    return LabelCentroidModel(scaler, keys, cents, z.select("conn_id", F.col("label_key").alias("label"), "z"))


def nearest_centroid_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id and the id of its nearest label centroid."""
    return label_centroid_model(spark, data_dir).scored.select("conn_id", "cluster")


def centroid_squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id, cluster and squared distance to that centroid."""
    return label_centroid_model(spark, data_dir).scored.select("conn_id", "cluster", "sq_distance")


def centroid_euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id, cluster and Euclidean distance to that centroid."""
    s = label_centroid_model(spark, data_dir).scored
    return s.select("conn_id", "cluster", F.sqrt("sq_distance").alias("distance"))


def mean_squared_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """n and the mean squared distance to the nearest centroid."""
    s = label_centroid_model(spark, data_dir).scored
    return s.agg(F.count(F.lit(1)).alias("n"), F.avg("sq_distance").alias("cost"))


def mean_euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """n and the mean Euclidean distance to the nearest centroid."""
    s = label_centroid_model(spark, data_dir).scored
    return s.agg(F.count(F.lit(1)).alias("n"), F.avg(F.sqrt("sq_distance")).alias("mean_distance"))


def cluster_label_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, label key, count) for every pair that occurs."""
    return evaluate.contingency(label_centroid_model(spark, data_dir).scored)


def cluster_label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty cluster: size and label entropy in nats."""
    table = evaluate.contingency(label_centroid_model(spark, data_dir).scored)
    return evaluate.cluster_entropy(table).select("cluster", F.col("size").cast("long"), "entropy")


def weighted_cluster_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """n and the size-weighted mean of the cluster entropies."""
    table = evaluate.contingency(label_centroid_model(spark, data_dir).scored)
    return evaluate.weighted_entropy(table)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty cluster."""
    s = label_centroid_model(spark, data_dir).scored
    return s.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def cluster_label_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct label keys of each cluster, in ascending order."""
    table = evaluate.contingency(label_centroid_model(spark, data_dir).scored)
    return evaluate.cluster_members(table)


def top_distances(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n records farthest from their centroid, ranked from 1."""
    s = label_centroid_model(spark, data_dir).scored
    top = outliers.top_distances(s, n, "sq_distance", ["conn_id"])
    return top.select("rank", "conn_id", "cluster", "sq_distance")


def distance_threshold_flags(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Records at or beyond the n-th largest squared distance, with the strict test."""
    # Scoring is deterministic, so the pass that finds the threshold and the
    # pass that filters see identical distances without caching the scores.
    s = label_centroid_model(spark, data_dir).scored
    threshold = outliers.distance_threshold(s, n, "sq_distance")
    flagged = outliers.flag(s, threshold, "sq_distance", inclusive=True)
    return flagged.select("conn_id", "sq_distance", F.lit(threshold).alias("threshold"),
                          (F.col("sq_distance") > F.lit(threshold)).alias("strict"))


def sampled_cluster_sizes(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster sizes estimated from a repeatable Bernoulli sample."""
    model = label_centroid_model(spark, data_dir)
    sample = model.score(bernoulli_sample(model.rows, fraction, seed, ["conn_id"]))
    return (sample.groupBy("cluster").agg(F.count(F.lit(1)).alias("sampled"))
            .withColumn("estimate", F.col("sampled") / F.lit(float(fraction))))


# ---------------------------------------------------------- k-means models

def network_cluster_overview(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                             root: str | None = None) -> DataFrame:
    """Label counts, a default k=2 fit on raw numerics, its centroids, and
    the cluster-by-label table. Label counts are over the records fitted, so
    the table's counts summed per label equal them."""
    store = ArtifactStore(spark, "network_cluster_overview", root)
    prepared = prepare(connection_rows(spark, data_dir).select("label_key", "features"))
    store.write(prepared.groupBy(F.col("label_key").alias("label"))
                .agg(F.count(F.lit(1)).alias("count"))
                .orderBy(F.desc("count"), F.asc("label")), "label_counts")
    fit = fit_kmeans(prepared, 2, max_iter=DEFAULT["max_iter"], tol=DEFAULT["tol"], seed=seed)
    store.write(fit.centroid_df(spark), "centroids")
    table = store.write(
        evaluate.contingency(fit.assign(prepared), "cluster", "label_key")
        .withColumnRenamed("label_key", "label"), "cluster_label_counts")
    prepared.unpersist()
    return table


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str, k: int = 100, restarts: int = 10,
                            seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """Fit k-means from several seeds on raw numerics and keep the cheapest fit."""
    store = ArtifactStore(spark, "kmeans_best_of_restarts", root)
    prepared = prepare_vectors(connection_rows(spark, data_dir), "features")
    fits = fit_all(prepared, [(k, DEFAULT["max_iter"], 1e-6, seed + i) for i in range(restarts)], "vec")
    schema = T.StructType([T.StructField("seed", T.IntegerType()), T.StructField("cost", T.DoubleType()),
                           T.StructField("clusters", T.IntegerType()),
                           T.StructField("iterations", T.IntegerType())])
    store.write_rows([{"seed": seed + i, "cost": f.cost, "clusters": int(f.centroids.shape[0]),
                       "iterations": f.iterations} for i, f in enumerate(fits)], "starts", schema)
    best = min(fits, key=lambda f: f.cost)
    out = store.write(model_table(spark, best), "model")
    prepared.unpersist()
    return out


def kmeans_mixed_fit(spark: SparkSession, data_dir: str, k: int = 180, seed: int = DEFAULT_SEED,
                     root: str | None = None) -> DataFrame:
    """The mixed detector's model: drop-last one-hot plus numerics, scaled, k=180."""
    store = ArtifactStore(spark, "kmeans_mixed_fit", root)
    vectors, enc, scaler = mixed_vectors(connection_rows(spark, data_dir, require_categories=True), [])
    store.write(enc.to_df(spark), "category_indexes")
    store.write(scaler.to_df(spark), "scale_factors")
    prepared = prepare(vectors)
    fit = fit_kmeans(prepared, k, max_iter=TUNED["max_iter"], tol=TUNED["tol"], seed=seed,
                     features_col="vec", numbers=len(NUMERIC_COLUMNS))
    out = store.write(model_table(spark, fit), "model")
    prepared.unpersist()
    return out


def cluster_projection_3d(spark: SparkSession, data_dir: str, k: int = 100, fraction: float = 0.01,
                          seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """Cluster raw numerics (k=100), sample 1%, and project to 3-D for inspection."""
    store = ArtifactStore(spark, "cluster_projection_3d", root)
    prepared = prepare(connection_rows(spark, data_dir).select("conn_id", "features"))
    fit = fit_kmeans(prepared, k, max_iter=TUNED["max_iter"], tol=DEFAULT["tol"], seed=seed)
    store.write(fit.centroid_df(spark), "centroids")
    m = projection_matrix(len(NUMERIC_COLUMNS), 3, seed)
    mrows = [{"feature": name, "pos": i, "x": float(m[i, 0]), "y": float(m[i, 1]), "z": float(m[i, 2])}
             for i, name in enumerate(NUMERIC_COLUMNS)]
    mschema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("pos", T.IntegerType())]
                           + [T.StructField(a, T.DoubleType()) for a in "xyz"])
    store.write_rows(mrows, "projection_matrix", mschema)
    sample = bernoulli_sample(prepared, fraction, seed, ["conn_id"])
    scored = fit.assign(sample)
    out = store.write(scored.select("conn_id", "cluster", *project(F.col("features"), m)), "projection")
    store.write(out.groupBy("cluster").agg(F.count(F.lit(1)).alias("sampled")), "sample_cluster_sizes")
    prepared.unpersist()
    return out


def _network_sweep(spark, data_dir, job, ks, settings, features, seed, root, kind, report_k=None):
    store = ArtifactStore(spark, job, root)
    numbers = 0
    if features == "mixed":
        data, enc, scaler = mixed_vectors(connection_rows(spark, data_dir, require_categories=True), ["label_key"])
        store.write(enc.to_df(spark), "category_indexes")
        store.write(scaler.to_df(spark), "scale_factors")
        prepared, numbers = prepare(data.withColumnRenamed("label_key", "label")), len(NUMERIC_COLUMNS)
    else:
        data = connection_rows(spark, data_dir)
        col = "features"
        if features == "scaled":
            scaler = UnitStdScaler.fit(data, NUMERIC_COLUMNS)
            store.write(scaler.to_df(spark), "scale_factors")
            data = scaler.transform(data)
            col = "scaled"
        prepared = prepare_vectors(data.drop("label").withColumnRenamed("label_key", "label"), col, ("label",))
    plan = [(k, name, s["max_iter"], s["tol"]) for k in ks for name, s in settings]
    results = sweep(spark, prepared, plan, kind, store, seed=seed, features_col="vec", label_col="label",
                    numbers=numbers)
    if report_k:
        refit = fit_kmeans(prepared, report_k, max_iter=TUNED["max_iter"], tol=TUNED["tol"],
                           seed=seed + 1, features_col="vec", numbers=numbers)
        store.write(refit.centroid_df(spark), f"centroids_refit_k{report_k}")
        store.write(evaluate.contingency(refit.assign(prepared, "vec"), "cluster", "label"),
                    f"cluster_label_counts_k{report_k}")
    prepared.unpersist()
    if kind == "cost":
        rows = [{"k": r["k"], "setting": r["setting"], "cost": r["score"]} for r in results]
        return store.write_rows(rows, "costs", SWEEP_COST_SCHEMA)
    rows = [{"k": r["k"], "entropy": r["score"]} for r in results]
    return store.write_rows(rows, "entropies", SWEEP_ENTROPY_SCHEMA)


def network_raw_cost_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean squared cost on raw numerics, k = 20..100 step 20, default and tuned."""
    return _network_sweep(spark, data_dir, "network_raw_cost_sweep", ks or k_range(20, 100, 20),
                          [("default", DEFAULT), ("tuned", TUNED)], "raw", seed, root, "cost")


def network_scaled_cost_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean squared cost on scaled numerics, k = 60..270 step 30, tuned."""
    return _network_sweep(spark, data_dir, "network_scaled_cost_sweep", ks or k_range(60, 270, 30),
                          [("tuned", TUNED)], "scaled", seed, root, "cost")


def network_mixed_cost_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                             root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean squared cost on mixed scaled features, k = 60..270 step 30, tuned."""
    return _network_sweep(spark, data_dir, "network_mixed_cost_sweep", ks or k_range(60, 270, 30),
                          [("tuned", TUNED)], "mixed", seed, root, "cost")


def network_mixed_entropy_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, report_k: int = 180,
                                root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Weighted label entropy on mixed scaled features, k = 60..270 step 30,
    then the cluster-by-label table of a refit at k=180."""
    return _network_sweep(spark, data_dir, "network_mixed_entropy_sweep", ks or k_range(60, 270, 30),
                          [("tuned", TUNED)], "mixed", seed, root, "entropy", report_k=report_k)


# ---------------------------------------------------------------- detectors

@dataclass
class MixedDetection:
    scored: DataFrame  # conn_id, label, label_key, cluster, distance, flagged
    threshold: float
    store: ArtifactStore


def detect_mixed(spark: SparkSession, kept: DataFrame, store: ArtifactStore, k: int = 180,
                 seed: int = DEFAULT_SEED, top_n: int = 100,
                 key_cols: tuple = ("conn_id",)) -> MixedDetection:
    """Mixed detector on kept records (categoricals normalised, ``features`` unused).

    Writes category_indexes, scale_factors, centroids and flagged.
    """
    vectors, enc, scaler = mixed_vectors(kept, [*key_cols, "label", "label_key"])
    store.write(enc.to_df(spark), "category_indexes")
    store.write(scaler.to_df(spark), "scale_factors")
    prepared = prepare(vectors)
    fit = fit_kmeans(prepared, k, max_iter=TUNED["max_iter"], tol=TUNED["tol"], seed=seed,
                     features_col="vec", numbers=len(NUMERIC_COLUMNS))
    scored = persist(fit.assign(prepared, "vec").drop("vec"))
    threshold = outliers.distance_threshold(scored, top_n)
    store.write(model_table(spark, fit), "centroids")
    flagged = store.write(outliers.flag(scored, threshold), "flagged")
    count = flagged.count()
    store.write_rows([{"rows": scaler.n, "flagged": count, "threshold": threshold,
                       "inclusive": True, "top_n": top_n}], "summary", outliers.SUMMARY_SCHEMA)
    store.write_json({"k": k, "clusters": int(fit.centroids.shape[0]), "iterations": fit.iterations,
                      "converged": fit.converged,
                      "seed": seed, "top_n": top_n,
                      "threshold": threshold, "flagged": count}, "run")
    prepared.unpersist()
    return MixedDetection(scored.withColumn("flagged", F.col("distance") >= F.lit(threshold)),
                          threshold, store)


def mixed_outlier_detection(spark: SparkSession, data_dir: str, k: int = 180, seed: int = DEFAULT_SEED,
                            root: str | None = None) -> DataFrame:
    """Connection records at or beyond the 100th largest squared distance under
    the mixed detector."""
    store = ArtifactStore(spark, "mixed_outlier_detection", root)
    kept = connection_rows(spark, data_dir, require_categories=True)
    result = detect_mixed(spark, kept, store, k=k, seed=seed)
    result.scored.unpersist()
    return store.read("flagged").select("conn_id", "label", "cluster", "distance")


def flagged_family_summary(spark: SparkSession, data_dir: str, k: int = 180, seed: int = DEFAULT_SEED,
                           root: str | None = None) -> DataFrame:
    """Kept and flagged records of the mixed detector per attack family."""
    store = ArtifactStore(spark, "flagged_family_summary", root)
    kept = connection_rows(spark, data_dir, require_categories=True)
    result = detect_mixed(spark, kept, store, k=k, seed=seed)
    per_label = result.scored.groupBy("label_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("flagged"), 1)).alias("flagged"))
    families = read_table(spark, data_dir, "attack_families").withColumnRenamed("label", "label_key")
    joined = per_label.join(families, "label_key", "left").withColumn(
        "family", F.when(F.col("label_key") == "normal", F.lit("normal")).otherwise(F.col("family")))
    out = (joined.groupBy("family")
           .agg(F.sum("records").cast("long").alias("records"),
                F.sum("flagged").cast("long").alias("flagged"))
           .withColumn("flag_rate", F.col("flagged") / F.col("records")))
    written = store.write(out, "family_summary")
    result.scored.unpersist()
    return written


# ----------------------------------------------------------- frozen detector

def frozen_features(df: DataFrame, enc: CategoryEncoder) -> tuple[DataFrame, list[str]]:
    """duration, full one-hot of the categoricals, then the other 37 numerics."""
    rest = [c for c in NUMERIC_COLUMNS if c != "duration"]
    names = ["duration", *(n for c in CATEGORICAL_COLUMNS for n in enc.names(c)), *rest]
    return df.withColumn("features", F.concat(
        F.array(F.col("duration").cast("double")), *map(enc.vector, CATEGORICAL_COLUMNS),
        F.array(*[F.col(c).cast("double") for c in rest]))), names


def fit_frozen_detector(spark: SparkSession, data_dir: str, k: int = 150, seed: int = DEFAULT_SEED,
                        top_n: int = 100, cutoff: datetime = HOLDOUT_START,
                        root: str | None = None, store: ArtifactStore | None = None) -> str:
    """Fit the detector on records before ``cutoff`` and write it; returns its path.

    Features are z-scored with the fitting rows' statistics; the threshold
    is the fitting rows' n-th largest Euclidean distance.
    """
    store = store or ArtifactStore(spark, "frozen_connection_detector", root)
    kept = connection_rows(spark, data_dir, require_categories=True)
    fitting = prepare(mixed_input(kept.where(F.col("start_ts") < F.lit(cutoff))))
    enc = CategoryEncoder.fit_values(fitting, CATEGORICAL_COLUMNS, drop_last=False)
    feats, names = frozen_features(fitting, enc)
    scaler = ZScoreScaler.fit(feats, names)
    prepared = scaler.transform(feats).select("scaled")
    fit = fit_kmeans(prepared, k, max_iter=DEFAULT["max_iter"], tol=1e-6, seed=seed, features_col="scaled")
    scored = fit.assign(prepared, "scaled", squared=False)
    threshold = outliers.distance_threshold(scored, top_n)
    detector = FrozenDetector(enc, scaler, fit.centroids, threshold, top_n, squared=False,
                              inclusive=False, fitted_rows=scaler.n)
    path = detector.save(store)
    fitting.unpersist()
    return path


def _stored(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path``, complete or not."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return True


def _is_complete(spark: SparkSession, path: str) -> bool:
    """A stored detector is complete once its last table, the threshold, has its row."""
    try:
        return spark.read.parquet(f"{path}/threshold").head() is not None
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _content_key(spark: SparkSession, data_dir: str, cutoff: datetime) -> str:
    """A hash of the records that a detector is fitted on, whatever their order."""
    rows = connection_rows(spark, data_dir, require_categories=True).where(F.col("start_ts") < F.lit(cutoff))
    state = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{state[0]}|{state[1]}"


def frozen_detector(spark: SparkSession, data_dir: str, k: int = 150, seed: int = DEFAULT_SEED,
                    top_n: int = 100, cutoff: datetime = HOLDOUT_START,
                    root: str | None = None) -> str:
    """Path of the frozen detector for these records and settings.

    Its folder is named by a hash of the early records' content and the
    settings. It is fitted once and every later job (batch evaluation, stream
    scoring) reads the same model, while changed records get a new one. A
    folder that a failed run left incomplete is passed over for the next.
    """
    content = _content_key(spark, data_dir, cutoff)
    key = hashlib.sha256(f"{content}|{k}|{seed}|{top_n}|{cutoff.isoformat()}".encode()).hexdigest()[:16]
    for attempt in itertools.count():
        store = ArtifactStore(spark, "frozen_connection_detector", root, run_id=f"model-{key}-{attempt}")
        if _is_complete(spark, store.path):
            return store.path
        if not _stored(spark, store.table_path("dictionaries")):
            return fit_frozen_detector(spark, data_dir, k, seed, top_n, cutoff, store=store)


def unseen_category_check(spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START) -> DataFrame:
    """Category values of the frozen detector's fitting records and of newer ones.

    field, value, fit_records, new_records and unseen (no fitting record has
    it). Read it before scoring: an unseen value encodes as all zeros, unless
    the scoring is strict, which then fails.
    """
    kept = connection_rows(spark, data_dir, require_categories=True)
    new = (F.col("start_ts") >= F.lit(cutoff)).alias("new")
    pairs = ", ".join(f"'{c}', {c}" for c in CATEGORICAL_COLUMNS)
    values = kept.select(new, *CATEGORICAL_COLUMNS).selectExpr(
        "new", f"stack({len(CATEGORICAL_COLUMNS)}, {pairs}) as (field, value)")
    return (values.groupBy("field", "value")
            .agg(F.count_if(~F.col("new")).alias("fit_records"), F.count_if("new").alias("new_records"))
            .withColumn("unseen", F.col("fit_records") == 0))


def score_with_frozen(spark: SparkSession, data_dir: str, model_path: str,
                      cutoff: datetime = HOLDOUT_START, strict: bool = False) -> DataFrame:
    """Score records from ``cutoff`` on with the detector stored at ``model_path``.

    With ``strict``, category values that the detector was not fitted on raise
    a ValueError that names them all, before anything is scored.
    """
    detector = FrozenDetector.load(spark, model_path, CATEGORICAL_COLUMNS)
    kept = connection_rows(spark, data_dir, require_categories=True)
    later = kept.where(F.col("start_ts") >= F.lit(cutoff))
    if strict:
        unseen = detector.encoder.unseen(later).orderBy("column", "value").collect()
        if unseen:
            raise ValueError("the detector was not fitted on " + ", ".join(f"{c} '{v}'" for c, v in unseen))
    feats, _ = frozen_features(later, detector.encoder)
    return detector.score(feats.select("conn_id", "label_key", "features"))


def new_record_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       root: str | None = None, strict: bool = False) -> DataFrame:
    """Fit the detector on early records, freeze it, score the later ones.

    The detector is written once per source and settings (see
    ``frozen_detector``) and read back for scoring; pass ``model_path`` to
    score with another frozen detector. With ``strict``, unseen category
    values make it fail.
    """
    path = model_path or frozen_detector(spark, data_dir, root=root)
    scored = score_with_frozen(spark, data_dir, path, strict=strict)
    return scored.select("conn_id", "cluster", "distance", "is_outlier")


def held_out_detector_evaluation(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                 root: str | None = None) -> DataFrame:
    """Per label key of the later records: scored, flagged and flag rate."""
    path = model_path or frozen_detector(spark, data_dir, root=root)
    scored = score_with_frozen(spark, data_dir, path)
    return (scored.groupBy(F.col("label_key").alias("label"))
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count(F.when(F.col("is_outlier"), 1)).alias("flagged"))
            .withColumn("flag_rate", F.col("flagged") / F.col("scored")))


# Expected-result SQL (DuckDB dialect) for the connection jobs whose result plain
# SQL can state; tests compare the jobs with it over views named like the
# tables. The label-centroid chain is spelled out column by column.
_LABEL_KEY_SQL = r"regexp_replace(regexp_replace(label, '^\s+|\s+$', '', 'g'), '\.$', '')"
_CONN_KEPT_SQL = (
    "SELECT * FROM conn_records WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_COLUMNS)
    + "".join(f" AND isfinite({c})" for c in DOUBLE_COLUMNS)
)
_NUMERIC_LIST_SQL = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC_COLUMNS) + "]"

CONNECTION_LABEL_COUNTS_SQL = f"""
SELECT {_LABEL_KEY_SQL} AS label, count(*) AS count
FROM conn_records GROUP BY 1 ORDER BY count DESC, label
"""

LABEL_FAMILY_ROLLUP_SQL = f"""
WITH c AS (SELECT {_LABEL_KEY_SQL} AS label, count(*) AS count FROM conn_records GROUP BY 1)
SELECT c.label, f.family, c.count
FROM c LEFT JOIN attack_families f ON c.label = f.label
ORDER BY c.count DESC, c.label
"""

CONNECTION_FEATURE_MOMENTS_SQL = f"""
WITH kept AS ({_CONN_KEPT_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS pos, CAST({c} AS DOUBLE) AS x FROM kept"
                      for i, c in enumerate(NUMERIC_COLUMNS))}
)
SELECT feature, pos, count(*) AS n, sum(x) AS sum, sum(x * x) AS sum_sq, avg(x) AS mean,
       stddev_pop(x) AS std_pop
FROM long GROUP BY feature, pos
"""

CONNECTION_FEATURE_VECTORS_SQL = f"""
WITH kept AS ({_CONN_KEPT_SQL})
SELECT conn_id, {_NUMERIC_LIST_SQL} AS features, label FROM kept
"""

_ZSCORE_STATS_SQL = ", ".join(
    f"avg(CAST({c} AS DOUBLE)) AS m{i}, stddev_pop(CAST({c} AS DOUBLE)) AS s{i}"
    for i, c in enumerate(NUMERIC_COLUMNS))
_ZSCORE_LIST_SQL = "[" + ", ".join(
    f"CASE WHEN s{i} > 0 THEN (CAST({c} AS DOUBLE) - m{i}) / s{i} ELSE CAST({c} AS DOUBLE) - m{i} END"
    for i, c in enumerate(NUMERIC_COLUMNS)) + "]"

CONNECTION_ZSCORE_SQL = f"""
WITH kept AS ({_CONN_KEPT_SQL}),
st AS (SELECT {_ZSCORE_STATS_SQL} FROM kept)
SELECT conn_id, {_ZSCORE_LIST_SQL} AS z FROM kept, st
"""

CATEGORY_FREQUENCY_INDEX_SQL = f"""
WITH long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS col, lower(trim({c})) AS value FROM conn_records"
                      for c in CATEGORICAL_COLUMNS)}
),
c AS (SELECT col, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY col, value)
SELECT col AS "column", value, count,
       CAST(row_number() OVER (PARTITION BY col ORDER BY count DESC, value) - 1 AS INTEGER) AS idx
FROM c
"""

# Every kept record with its nearest label centroid and squared distance:
# each record's distances to the list of centroids, first minimum wins.
_D = len(NUMERIC_COLUMNS)
LABEL_CENTROID_SCORES_SQL = f"""
WITH kept AS ({_CONN_KEPT_SQL}),
st AS (SELECT {_ZSCORE_STATS_SQL} FROM kept),
z AS (SELECT conn_id, {_LABEL_KEY_SQL} AS label, {_ZSCORE_LIST_SQL} AS z FROM kept, st),
cent AS (
  SELECT label AS key, [{", ".join(f"avg(z[{i + 1}])" for i in range(_D))}] AS c
  FROM z GROUP BY label
),
model AS (SELECT list(c ORDER BY key) AS cs FROM cent),
d AS (
  SELECT conn_id, label,
         list_transform(cs, lambda c: {" + ".join(f"(z[{i + 1}] - c[{i + 1}]) * (z[{i + 1}] - c[{i + 1}])"
                                                  for i in range(_D))}) AS ds
  FROM z, model
)
SELECT conn_id, label, CAST(list_position(ds, list_min(ds)) - 1 AS INTEGER) AS cluster,
       list_min(ds) AS sq_distance
FROM d
"""

NEAREST_CENTROID_ASSIGNMENT_SQL = f"SELECT conn_id, cluster FROM ({LABEL_CENTROID_SCORES_SQL})"
CENTROID_SQUARED_DISTANCE_SQL = (
    f"SELECT conn_id, cluster, sq_distance FROM ({LABEL_CENTROID_SCORES_SQL})")
CENTROID_EUCLIDEAN_DISTANCE_SQL = (
    f"SELECT conn_id, cluster, sqrt(sq_distance) AS distance FROM ({LABEL_CENTROID_SCORES_SQL})")
MEAN_SQUARED_COST_SQL = (
    f"SELECT count(*) AS n, avg(sq_distance) AS cost FROM ({LABEL_CENTROID_SCORES_SQL})")
MEAN_EUCLIDEAN_DISTANCE_SQL = (
    f"SELECT count(*) AS n, avg(sqrt(sq_distance)) AS mean_distance FROM ({LABEL_CENTROID_SCORES_SQL})")
CLUSTER_LABEL_CONTINGENCY_SQL = (
    f"SELECT cluster, label, count(*) AS count FROM ({LABEL_CENTROID_SCORES_SQL}) GROUP BY cluster, label")
CLUSTER_SIZES_SQL = (
    f"SELECT cluster, count(*) AS size FROM ({LABEL_CENTROID_SCORES_SQL}) GROUP BY cluster")
CLUSTER_LABEL_MEMBERS_SQL = (
    f"SELECT cluster, list_sort(list(DISTINCT label)) AS labels "
    f"FROM ({LABEL_CENTROID_SCORES_SQL}) GROUP BY cluster")
CLUSTER_LABEL_ENTROPY_SQL = f"""
WITH c AS (SELECT cluster, label, count(*) AS n FROM ({LABEL_CENTROID_SCORES_SQL}) GROUP BY cluster, label),
sz AS (SELECT cluster, sum(n) AS size FROM c GROUP BY cluster)
SELECT c.cluster, CAST(sz.size AS BIGINT) AS size,
       greatest(sum(-(c.n / sz.size) * ln(c.n / sz.size)), 0.0) AS entropy
FROM c JOIN sz USING (cluster) GROUP BY c.cluster, sz.size
"""
WEIGHTED_CLUSTER_ENTROPY_SQL = f"""
WITH e AS ({CLUSTER_LABEL_ENTROPY_SQL})
SELECT CAST(sum(size) AS BIGINT) AS n, sum(size * entropy) / sum(size) AS entropy FROM e
"""
TOP_DISTANCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sq_distance DESC, conn_id) AS INTEGER) AS rank,
       conn_id, cluster, sq_distance
FROM ({LABEL_CENTROID_SCORES_SQL})
ORDER BY sq_distance DESC, conn_id LIMIT 100
"""
DISTANCE_THRESHOLD_FLAGS_SQL = f"""
WITH s AS ({LABEL_CENTROID_SCORES_SQL}),
t AS (SELECT min(sq_distance) AS threshold
      FROM (SELECT sq_distance FROM s ORDER BY sq_distance DESC LIMIT 100))
SELECT conn_id, sq_distance, threshold, sq_distance > threshold AS strict
FROM s, t WHERE sq_distance >= threshold
"""

# Drop-last one-hot vectors and the scaled mixed vector, with each
# dictionary gathered into one ordered list per column.
_CONN_KEPT_CATS_SQL = (
    f"SELECT * FROM ({_CONN_KEPT_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL_COLUMNS)
)
_DROP_LAST_DICTS_SQL = ", ".join(
    f"""d_{c} AS (
  SELECT list(value ORDER BY n DESC, value) AS vals
  FROM (SELECT lower(trim({c})) AS value, count(*) AS n FROM kept GROUP BY 1)
)""" for c in CATEGORICAL_COLUMNS)
_DICTS_FROM_SQL = ", ".join(f"d_{c}" for c in CATEGORICAL_COLUMNS)


def _drop_last_vector(c: str) -> str:
    return (f"list_transform(list_slice(d_{c}.vals, 1, len(d_{c}.vals) - 1), "
            f"lambda v: CASE WHEN v = lower(trim(kept.{c})) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)")


ONE_HOT_DROP_LAST_SQL = f"""
WITH kept AS ({_CONN_KEPT_CATS_SQL}),
{_DROP_LAST_DICTS_SQL}
SELECT conn_id, {", ".join(f"{_drop_last_vector(c)} AS {c}_vec" for c in CATEGORICAL_COLUMNS)}
FROM kept, {_DICTS_FROM_SQL}
"""

MIXED_FEATURE_VECTORS_SQL = f"""
WITH kept AS ({_CONN_KEPT_CATS_SQL}),
{_DROP_LAST_DICTS_SQL},
u AS (
  SELECT conn_id, list_concat({_NUMERIC_LIST_SQL}, {", ".join(_drop_last_vector(c) for c in CATEGORICAL_COLUMNS)}) AS vec
  FROM kept, {_DICTS_FROM_SQL}
),
sd AS (
  SELECT list(s ORDER BY pos) AS sds
  FROM (SELECT pos, stddev_samp(v) AS s
        FROM (SELECT unnest(vec) AS v, unnest(range(1, len(vec) + 1)) AS pos FROM u)
        GROUP BY pos)
)
SELECT conn_id,
       list_transform(range(1, len(vec) + 1),
                      lambda i: CASE WHEN sds[i] > 0 THEN vec[i] / sds[i] ELSE 0.0 END) AS features
FROM u, sd
"""

# The default projection written out as exact literals, row by row.
_DEFAULT_PROJECTION = projection_matrix(len(NUMERIC_COLUMNS), 3, 7)
RANDOM_PROJECTION_3D_SQL = f"""
WITH kept AS ({_CONN_KEPT_SQL})
SELECT conn_id, {", ".join(
    " + ".join(f"CAST({c} AS DOUBLE) * CAST('{float(_DEFAULT_PROJECTION[i, j])!r}' AS DOUBLE)"
               for i, c in enumerate(NUMERIC_COLUMNS)) + f" AS {axis}"
    for j, axis in enumerate("xyz"))}
FROM kept
"""
