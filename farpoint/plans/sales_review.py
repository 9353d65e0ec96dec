"""Reports that help to trust, explain and renew the sales detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.expressions import double_array
from farpoint.operators import outliers
from farpoint.operators.assign import distances_to_models
from farpoint.operators.kmeans import TUNED, fit_all, prepare_vectors
from farpoint.operators.scaling import UnitStdScaler
from farpoint.plans.common import DEFAULT_SEED, persist
from farpoint.plans.sales import OUTPUT_COLUMNS, SALES_COLUMNS, detect_scaled, written_sales
from farpoint.sources.tables import SALES_FEATURES
from farpoint.workspace import ArtifactStore

#: Lines of earlier months (yyyyMM) fit the model whose drift is measured.
DRIFT_START = 201707


def flagged_line_reasons(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                         root: str | None = None) -> DataFrame:
    """Which feature sets each flagged sales line apart from its cluster.

    ``shares`` are the features' parts of the squared distance. The feature
    with the largest (the first of equal ones) is named, with the value that
    the cluster's centroid has for it in original units. All are null for a
    line that lies on its centroid.
    """
    store = ArtifactStore(spark, "flagged_line_reasons", root)
    result = detect_scaled(spark, written_sales(spark, data_dir, store), store, k=k, seed=seed)
    result.scored.unpersist()
    flagged = result.scaler.transform(result.flagged.withColumn("features", double_array(SALES_FEATURES)))
    units = F.array(*[F.lit(float(s or 0.0)) for s in result.scaler.stds])
    parts = F.zip_with("scaled", "centroid", lambda x, c: (x - c) * (x - c) / F.col("distance"))
    explained = (flagged.join(store.read("centroids").select("cluster", "centroid"), "cluster")
                 .withColumn("shares", F.when(F.col("distance") > 0, parts))
                 .withColumn("main_share", F.array_max("shares"))
                 .withColumn("at", F.array_position("shares", F.col("main_share")).cast("int")))
    names = F.array(*map(F.lit, SALES_FEATURES))
    return store.write(explained.select(
        *OUTPUT_COLUMNS, "shares", F.element_at(names, F.col("at")).alias("main_feature"), "main_share",
        (F.element_at("centroid", F.col("at")) * F.element_at(units, F.col("at"))).alias("expected_value")), "reasons")


def sales_detector_drift(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                         start: int = DRIFT_START, root: str | None = None) -> DataFrame:
    """How well a detector frozen on the months before ``start`` fits each month.

    Rising ``cost_ratio`` (mean squared distance against that of the fitting
    lines) or ``flag_rate`` says that it is time to fit again.
    """
    store = ArtifactStore(spark, "sales_detector_drift", root)
    kept = written_sales(spark, data_dir, store).withColumn("month", F.expr("trans_dt div 100").cast("int"))
    result = detect_scaled(spark, kept.where(F.col("month") < start), store, k=k, seed=seed)
    result.scored.unpersist()
    scored = result.fit.assign(result.scaler.transform(kept).select("month", "scaled"), "scaled")
    months = scored.groupBy("month").agg(
        F.count("*").alias("lines"), F.sum("distance").alias("total"),
        F.count_if(F.col("distance") >= result.threshold).alias("flagged")).withColumn("in_fit", F.col("month") < start)
    everything = Window.partitionBy(F.lit(0))  # one row for each month
    usual = (F.sum(F.when(F.col("in_fit"), F.col("total"))).over(everything)
             / F.sum(F.when(F.col("in_fit"), F.col("lines"))).over(everything))
    mean = F.col("total") / F.col("lines")
    return store.write(months.withColumn("usual", usual).select(
        "month", "in_fit", "lines", mean.alias("mean_distance"), "flagged",
        (F.col("flagged") / F.col("lines")).alias("flag_rate"),
        F.when(F.col("usual") > 0, mean / F.col("usual")).alias("cost_ratio")), "months")


def consensus_outlier_detection(spark: SparkSession, data_dir: str, k: int = 240, runs: int = 10,
                                seed: int = DEFAULT_SEED, top_n: int = 100, root: str | None = None) -> DataFrame:
    """Sales lines that the detector flags from any of several random starts.

    ``runs_flagged`` tells chance finds from lasting ones. ``max_distance``
    shows outliers that in some runs hide in a cluster of their own. The lines
    are scaled and cached once, and each pass over them serves all models.
    """
    store = ArtifactStore(spark, "consensus_outlier_detection", root)
    kept = written_sales(spark, data_dir, store)
    scaler = UnitStdScaler.fit(kept, SALES_FEATURES)
    store.write(scaler.to_df(spark), "scale_factors")
    scaled = prepare_vectors(scaler.transform(kept), "scaled", tuple(SALES_COLUMNS))
    fits = fit_all(scaled, [(k, TUNED["max_iter"], TUNED["tol"], seed + 1000 * run) for run in range(runs)], "vec")
    for run, found in enumerate(fits):
        store.write(found.centroid_df(spark), f"centroids_run{run}")
    scored = persist(distances_to_models(scaled, [f.centroids for f in fits], "vec"))
    each = [F.col("distances")[run] for run in range(runs)]
    limits = [outliers.distance_threshold(scored.select(d.alias("distance")), top_n) for d in each]
    counts = scored.agg(*[F.count_if(d >= limit) for d, limit in zip(each, limits)]).first()
    store.write_rows([{"run": i, "seed": f.seed, "threshold": limits[i], "flagged": counts[i]}
                      for i, f in enumerate(fits)], "runs", "run int, seed int, threshold double, flagged long")
    flags = sum((d >= limit).cast("int") for d, limit in zip(each, limits))
    out = store.write(scored.select(*SALES_COLUMNS, flags.alias("runs_flagged"),
                                    F.array_max("distances").alias("max_distance")).where("runs_flagged > 0"), "flagged")
    scored.unpersist()
    scaled.unpersist()
    return out
