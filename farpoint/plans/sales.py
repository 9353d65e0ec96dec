"""Jobs over the typed sales table (``txn_lines``).

The sales detector divides the seven features by their sample standard
deviations, fits k-means (k=240, 40 iterations, tolerance 1e-5), and flags
the lines at or beyond the 100th largest squared distance from their
centroid. The other jobs profile the table, fit models for comparison and
sweep k to choose it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.functions.expressions import all_present, double_array
from farpoint.operators import evaluate, outliers
from farpoint.operators.assign import distances_to_models
from farpoint.operators.kmeans import (
    DEFAULT,
    TUNED,
    KMeansFit,
    fit_all,
    fit_kmeans,
    model_table,
    prepare,
    prepare_vectors,
)
from farpoint.operators.scaling import UnitStdScaler
from farpoint.plans.common import (
    DEFAULT_SEED,
    SWEEP_COST_SCHEMA,
    SWEEP_ENTROPY_SCHEMA,
    k_range,
    persist,
    run_parallel,
    sweep,
    sweep_parallelism,
)
from farpoint.sources.tables import SALES_FEATURES, TXN_LINES_SCHEMA, read_table
from farpoint.workspace import ArtifactStore

SALES_COLUMNS = [f.name for f in TXN_LINES_SCHEMA.fields]
OUTPUT_COLUMNS = SALES_COLUMNS + ["cluster", "distance"]
# The values of k tried when the detector's k was chosen.
HIT_TALLY_KS = [2, 224, 230, 235, 238, 240, 245, 248, 250, 260, 280, 320]


def kept_sales(df: DataFrame, dedupe: bool = False) -> DataFrame:
    """Rows with all seven features present, plus their ``features`` array.

    With ``dedupe`` an exact repeat of a row counts once. Spark removes
    repeats with a hash aggregate that combines copies map-side, so a row
    delivered many times costs one row per partition in the shuffle.
    """
    kept = df.where(all_present(SALES_FEATURES, ["trans_amt"]))
    if dedupe:
        kept = kept.dropDuplicates()
    return kept.withColumn("features", double_array(SALES_FEATURES))


def sales_rows(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    return kept_sales(read_table(spark, data_dir, "txn_lines"), dedupe)


def written_sales(spark: SparkSession, data_dir: str, store: ArtifactStore) -> DataFrame:
    """The rows of ``sales_rows`` with repeats counted once, written to ``store`` and read back.

    A job that reads its rows several times thus removes their repeats once.
    """
    kept = store.write(sales_rows(spark, data_dir, dedupe=True).drop("features"), "kept")
    return kept.withColumn("features", double_array(SALES_FEATURES))


@dataclass
class ScaledDetection:
    """A fitted scaled detector and the rows it scored."""

    scaler: UnitStdScaler
    fit: KMeansFit
    scored: DataFrame
    threshold: float
    flagged: DataFrame
    flagged_count: int
    store: ArtifactStore


def detect_scaled(
    spark: SparkSession,
    kept: DataFrame,
    store: ArtifactStore,
    k: int = 240,
    max_iter: int = 40,
    tol: float = 1e-5,
    seed: int = DEFAULT_SEED,
    top_n: int = 100,
    inclusive: bool = True,
    names: list[str] = SALES_FEATURES,
    prefix: str = "",
) -> ScaledDetection:
    """Scale, fit, score and flag: the sales detector on prepared rows.

    ``kept`` has a ``features`` array and is read twice; only the scaled
    vectors and the other columns are cached, and MLlib shares them. Writes ``{prefix}scale_factors``,
    ``{prefix}centroids`` (cluster, size, centroid) and ``{prefix}flagged``.
    """
    scaler = UnitStdScaler.fit(kept, names)
    store.write(scaler.to_df(spark), f"{prefix}scale_factors")
    prepared = prepare_vectors(scaler.transform(kept), "scaled", tuple(c for c in kept.columns if c != "features"))
    fit = fit_kmeans(prepared, k, max_iter=max_iter, tol=tol, seed=seed, features_col="vec")
    scored = persist(fit.assign(prepared, "vec").drop("vec"))
    threshold = outliers.distance_threshold(scored, top_n)
    store.write(model_table(spark, fit), f"{prefix}centroids")
    flagged = store.write(outliers.flag(scored, threshold, inclusive=inclusive),
                          f"{prefix}flagged")
    count = flagged.count()
    store.write_rows([{"rows": scaler.n, "flagged": count, "threshold": threshold,
                       "inclusive": inclusive, "top_n": top_n}], f"{prefix}summary",
                     outliers.SUMMARY_SCHEMA)
    store.write_json({"k": k, "clusters": int(fit.centroids.shape[0]), "iterations": fit.iterations,
                      "converged": fit.converged,
                      "max_iter": max_iter, "tol": tol, "seed": seed, "top_n": top_n,
                      "threshold": threshold, "inclusive": inclusive, "flagged": count},
                     f"{prefix}run")
    prepared.unpersist()
    return ScaledDetection(scaler, fit, scored, threshold, flagged, count, store)


def numeric_outlier_detection(spark: SparkSession, data_dir: str, k: int = 240,
                              seed: int = DEFAULT_SEED, top_n: int = 100,
                              root: str | None = None) -> DataFrame:
    """Sales lines at or beyond the 100th largest scaled distance from their centroid.

    Rows with a null feature are left out and exact repeats count once.
    Output: the input columns, cluster and squared distance.
    """
    store = ArtifactStore(spark, "numeric_outlier_detection", root)
    kept = written_sales(spark, data_dir, store)
    result = detect_scaled(spark, kept, store, k=k, seed=seed, top_n=top_n)
    result.scored.unpersist()
    return result.flagged.select(*OUTPUT_COLUMNS)


def detector_hit_tally(spark: SparkSession, data_dir: str, ks: list[int] | None = None,
                       seed: int = DEFAULT_SEED, top_n: int = 100,
                       root: str | None = None) -> DataFrame:
    """Per k: flagged lines, known outliers (label 0) among them, precision, recall."""
    store = ArtifactStore(spark, "detector_hit_tally", root)
    ks = ks or HIT_TALLY_KS
    kept = written_sales(spark, data_dir, store).select("label", "features")
    scaler = UnitStdScaler.fit(kept, SALES_FEATURES)
    store.write(scaler.to_df(spark), "scale_factors")
    prepared = prepare_vectors(scaler.transform(kept), "scaled", ("label",))
    known = prepared.where(F.col("label") == 0).count()

    fits = fit_all(prepared, [(k, TUNED["max_iter"], TUNED["tol"], seed) for k in ks], "vec")
    scored = persist(distances_to_models(prepared, [f.centroids for f in fits], "vec"))

    def one(k: int, fit: KMeansFit, distance: Column) -> dict:
        threshold = outliers.distance_threshold(scored.select(distance.alias("distance")), top_n)
        store.write(model_table(spark, fit), f"centroids_k{k}")
        row = scored.where(distance >= threshold).agg(
            F.count(F.lit(1)).alias("flagged"),
            F.count(F.when(F.col("label") == 0, 1)).alias("hits"),
        ).head()
        flagged, hits = int(row["flagged"]), int(row["hits"])
        return {"k": k, "flagged": flagged, "hits": hits, "known": known,
                "precision": hits / flagged if flagged else None,
                "recall": hits / known if known else None}

    rows = run_parallel([lambda i=i, k=k: one(k, fits[i], F.col("distances")[i]) for i, k in enumerate(ks)],
                        sweep_parallelism(spark))
    scored.unpersist()
    schema = T.StructType([
        T.StructField("k", T.IntegerType()), T.StructField("flagged", T.LongType()),
        T.StructField("hits", T.LongType()), T.StructField("known", T.LongType()),
        T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    ])
    out = store.write_rows(rows, "tally", schema)
    prepared.unpersist()
    return out


def centroid_original_units(spark: SparkSession, data_dir: str, k: int = 240,
                            seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """The sales detector's centroids mapped back to original units, with sizes.

    A cluster of size 1 is an outlier that won a centroid of its own: its
    distance is 0, so the threshold test never flags it.
    """
    store = ArtifactStore(spark, "centroid_original_units", root)
    kept = written_sales(spark, data_dir, store)
    result = detect_scaled(spark, kept, store, k=k, seed=seed)
    model = store.read("centroids").collect()
    rows = []
    for r in sorted(model, key=lambda r: r["cluster"]):
        orig = result.scaler.unscale(r["centroid"])
        rows.append({"cluster": r["cluster"], "size": r["size"],
                     **{name: float(v) for name, v in zip(SALES_FEATURES, orig)}})
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType()), T.StructField("size", T.LongType())]
        + [T.StructField(name, T.DoubleType()) for name in SALES_FEATURES]
    )
    result.scored.unpersist()
    return store.write_rows(rows, "centroids_original_units", schema)


# Sales lines dated before this day (yyyyMMdd) fit the frozen sales
# detector; later lines are scored with it.
SALES_HOLDOUT_START = 20170701


def sales_detector_scoring(spark: SparkSession, data_dir: str, k: int = 240,
                           seed: int = DEFAULT_SEED, top_n: int = 100,
                           cutoff: int = SALES_HOLDOUT_START, root: str | None = None) -> DataFrame:
    """Freeze the sales detector on early lines and score the later ones.

    The detector (scale factors, centroids and the inclusive threshold at
    the 100th largest squared distance) is fitted on kept lines with
    trans_dt before ``cutoff`` and written; later lines are scored with it
    unchanged. Output: txn_id, trans_dt, cluster, distance, is_outlier.
    """
    store = ArtifactStore(spark, "sales_detector_scoring", root)
    kept = written_sales(spark, data_dir, store)
    fitting = kept.where(F.col("trans_dt") < F.lit(cutoff))
    result = detect_scaled(spark, fitting, store, k=k, seed=seed, top_n=top_n)
    result.scored.unpersist()
    later = result.scaler.transform(kept.where(F.col("trans_dt") >= F.lit(cutoff)))
    scored = result.fit.assign(later.select("txn_id", "trans_dt", "scaled"), "scaled")
    verdicts = scored.select("txn_id", "trans_dt", "cluster", "distance",
                             (F.col("distance") >= F.lit(result.threshold)).alias("is_outlier"))
    return store.write(verdicts, "scores")


def flagged_shop_summary(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                         root: str | None = None) -> DataFrame:
    """Kept and flagged lines of the sales detector per shop, with flag rate.

    A shop holding a large share of the lines costs one partial count per
    partition: the counts are combined map-side before the shuffle.
    """
    store = ArtifactStore(spark, "flagged_shop_summary", root)
    result = detect_scaled(spark, written_sales(spark, data_dir, store), store, k=k, seed=seed)
    flagged = F.col("distance") >= F.lit(result.threshold)
    per_shop = (result.scored.groupBy("shop_cd")
                .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(flagged, 1)).alias("flagged"))
                .withColumn("flag_rate", F.col("flagged") / F.col("lines")))
    out = store.write(per_shop, "shop_summary")
    result.scored.unpersist()
    return out


def _fit_model(spark: SparkSession, data_dir: str, job: str, k: int, max_iter: int, tol: float,
               scaled: bool, seed: int, root: str | None) -> DataFrame:
    store = ArtifactStore(spark, job, root)
    kept = prepare(sales_rows(spark, data_dir).select("features"))
    prepared, col = kept, "features"
    if scaled:
        scaler = UnitStdScaler.fit(kept, SALES_FEATURES)
        store.write(scaler.to_df(spark), "scale_factors")
        prepared, col = scaler.transform(kept).select("scaled"), "scaled"
    fit = fit_kmeans(prepared, k, max_iter=max_iter, tol=tol, seed=seed, features_col=col)
    out = store.write(model_table(spark, fit), "model")
    store.write_json({"k": k, "clusters": int(fit.centroids.shape[0]), "iterations": fit.iterations,
                      "converged": fit.converged,
                      "max_iter": max_iter, "tol": tol, "seed": seed},
                     "run")
    kept.unpersist()
    return out


def kmeans_default_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       root: str | None = None) -> DataFrame:
    """Two-cluster k-means on unscaled sales features with default convergence."""
    return _fit_model(spark, data_dir, "kmeans_default_fit", 2, DEFAULT["max_iter"],
                      DEFAULT["tol"], False, seed, root)


def kmeans_tuned_fit(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                     root: str | None = None) -> DataFrame:
    """k=240 on unscaled sales features, 40 iterations, tolerance 1e-5."""
    return _fit_model(spark, data_dir, "kmeans_tuned_fit", k, TUNED["max_iter"], TUNED["tol"],
                      False, seed, root)


def kmeans_scaled_fit(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                      root: str | None = None) -> DataFrame:
    """The sales detector's model: unit-deviation scaling, then k=240."""
    return _fit_model(spark, data_dir, "kmeans_scaled_fit", k, TUNED["max_iter"], TUNED["tol"],
                      True, seed, root)


def _label_counts(df: DataFrame, label_col: str) -> DataFrame:
    return (df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("label")))


def sales_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label, most frequent first (every row counts)."""
    df = read_table(spark, data_dir, "txn_lines")
    return (df.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("label")))


def sales_cluster_overview(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           root: str | None = None) -> DataFrame:
    """Label counts, a default k=2 fit on raw features, its centroids and
    the cluster-by-label table. Label counts are over the rows fitted, so
    the table's counts summed per label equal them."""
    store = ArtifactStore(spark, "sales_cluster_overview", root)
    prepared = prepare(sales_rows(spark, data_dir).select("label", "features"))
    store.write(_label_counts(prepared, "label"), "label_counts")
    fit = fit_kmeans(prepared, 2, max_iter=DEFAULT["max_iter"], tol=DEFAULT["tol"], seed=seed)
    store.write(fit.centroid_df(spark), "centroids")
    table = store.write(evaluate.contingency(fit.assign(prepared), "cluster", "label"),
                        "cluster_label_counts")
    prepared.unpersist()
    return table


SALES_MOMENTS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()),
    T.StructField("std_samp", T.DoubleType()),
])


def sales_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales feature: n, mean and sample standard deviation."""
    df = sales_rows(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(SALES_FEATURES)):
        aggs += [F.avg(F.col("features")[i]).alias(f"m{i}"),
                 F.stddev_samp(F.col("features")[i]).alias(f"s{i}")]
    stats = df.agg(*aggs)
    stack = ", ".join(f"'{name}', {i}, m{i}, s{i}" for i, name in enumerate(SALES_FEATURES))
    return stats.selectExpr(
        "n", f"stack({len(SALES_FEATURES)}, {stack}) as (feature, pos, mean, std_samp)"
    ).select("feature", F.col("pos").cast("int"), "n", "mean", "std_samp")


def sales_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id and the seven features as one double array, per kept row."""
    return sales_rows(spark, data_dir).select("txn_id", "features")


def sales_unit_std_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id and each feature divided by its sample deviation (0 if that is 0)."""
    df = sales_rows(spark, data_dir)
    scaler = UnitStdScaler.fit(df, SALES_FEATURES)
    return scaler.transform(df).select("txn_id", "scaled")


def _sales_sweep(spark, data_dir, job, ks, settings, scaled, seed, root, score_kind):
    store = ArtifactStore(spark, job, root)
    kept = sales_rows(spark, data_dir).select("label", "features")
    col = "features"
    if scaled:
        scaler = UnitStdScaler.fit(kept, SALES_FEATURES)
        store.write(scaler.to_df(spark), "scale_factors")
        kept, col = scaler.transform(kept), "scaled"
    prepared = prepare_vectors(kept, col, ("label",))
    plan = [(k, name, s["max_iter"], s["tol"]) for k in ks for name, s in settings]
    results = sweep(spark, prepared, plan, score_kind, store, seed=seed, features_col="vec", label_col="label")
    return store, prepared, results


def sales_raw_cost_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean squared cost on unscaled features, k = 20..300 step 20, default and tuned."""
    store, prepared, res = _sales_sweep(spark, data_dir, "sales_raw_cost_sweep", ks or k_range(20, 300, 20),
                                        [("default", DEFAULT), ("tuned", TUNED)], False, seed, root,
                                        "cost")
    prepared.unpersist()
    rows = [{"k": r["k"], "setting": r["setting"], "cost": r["score"]} for r in res]
    return store.write_rows(rows, "costs", SWEEP_COST_SCHEMA)


def sales_scaled_cost_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean squared cost on scaled features, k = 100..400 step 20, tuned."""
    store, prepared, res = _sales_sweep(spark, data_dir, "sales_scaled_cost_sweep",
                                        ks or k_range(100, 400, 20), [("tuned", TUNED)], True, seed, root,
                                        "cost")
    prepared.unpersist()
    rows = [{"k": r["k"], "setting": r["setting"], "cost": r["score"]} for r in res]
    return store.write_rows(rows, "costs", SWEEP_COST_SCHEMA)


def sales_entropy_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                        report_k: int = 220, root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Weighted label entropy on scaled features, k = 100..400 step 20, then the
    cluster-by-label table of a refit at k=220."""
    store, prepared, res = _sales_sweep(spark, data_dir, "sales_entropy_sweep",
                                        ks or k_range(100, 400, 20), [("tuned", TUNED)], True, seed, root,
                                        "entropy")
    refit = fit_kmeans(prepared, report_k, max_iter=TUNED["max_iter"], tol=TUNED["tol"],
                       seed=seed + 1, features_col="vec")
    store.write(refit.centroid_df(spark), f"centroids_refit_k{report_k}")
    store.write(evaluate.contingency(refit.assign(prepared, "vec"), "cluster", "label"),
                f"cluster_label_counts_k{report_k}")
    prepared.unpersist()
    rows = [{"k": r["k"], "entropy": r["score"]} for r in res]
    return store.write_rows(rows, "entropies", SWEEP_ENTROPY_SCHEMA)


# Expected-result SQL (DuckDB dialect) for the sales jobs whose result plain SQL
# can state; tests compare the jobs with it over views named like the tables.
_SALES_KEPT_SQL = (
    "SELECT * FROM txn_lines WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in SALES_FEATURES)
    + " AND isfinite(trans_amt)"
)

SALES_LABEL_COUNTS_SQL = """
SELECT label, count(*) AS count
FROM txn_lines
GROUP BY label
ORDER BY count DESC, label
"""

SALES_FEATURE_MOMENTS_SQL = f"""
WITH kept AS ({_SALES_KEPT_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS pos, CAST({c} AS DOUBLE) AS x FROM kept"
                      for i, c in enumerate(SALES_FEATURES))}
)
SELECT feature, pos, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std_samp
FROM long GROUP BY feature, pos
"""

SALES_FEATURE_VECTORS_SQL = f"""
WITH kept AS ({_SALES_KEPT_SQL})
SELECT txn_id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in SALES_FEATURES)}] AS features
FROM kept
"""

SALES_UNIT_STD_SCALING_SQL = f"""
WITH kept AS ({_SALES_KEPT_SQL}),
s AS (SELECT {", ".join(f"stddev_samp(CAST({c} AS DOUBLE)) AS s{i}" for i, c in enumerate(SALES_FEATURES))}
      FROM kept)
SELECT txn_id,
       [{", ".join(f"CASE WHEN s{i} > 0 THEN CAST({c} AS DOUBLE) / s{i} ELSE 0.0 END"
                   for i, c in enumerate(SALES_FEATURES))}] AS scaled
FROM kept, s
"""
