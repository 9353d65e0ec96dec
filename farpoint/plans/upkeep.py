"""Jobs that put the frozen connection detector to use on new records and keep it current."""

from __future__ import annotations

import hashlib
from datetime import datetime

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.assign import assign_nearest
from farpoint.operators.detector import FrozenDetector
from farpoint.plans.connections import HOLDOUT_START, connection_rows, frozen_detector, frozen_features
from farpoint.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from farpoint.workspace import ArtifactStore


def new_record_labelling(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         cutoff: datetime = HOLDOUT_START, root: str | None = None) -> DataFrame:
    """Suggest a label for each new record: the most frequent one among the earlier records of its cluster.

    ``confidence`` is that label's share of them; of equally frequent labels
    the first by name is taken. The new records' own labels are only shown
    beside it. Writes ``suggestions`` (per cluster) and ``agreement``, the
    share of new records whose suggestion equals their label.
    """
    path = model_path or frozen_detector(spark, data_dir, root=root)
    detector = FrozenDetector.load(spark, path, CATEGORICAL_COLUMNS)
    store = ArtifactStore(spark, "new_record_labelling", root)
    feats, _ = frozen_features(connection_rows(spark, data_dir, require_categories=True), detector.encoder)
    new = F.col("start_ts") >= F.lit(cutoff)
    scored = store.write(detector.score(feats.select("conn_id", "label_key", new.alias("new"), "features"))
                         .drop("features"), "scored")
    counts = scored.where(~F.col("new")).groupBy("cluster", "label_key").agg(F.count("*").alias("records"))
    best = F.min(F.struct((-F.col("records")).alias("order"), "label_key"))
    suggestions = store.write(counts.groupBy("cluster").agg(best.alias("best"), F.sum("records").alias("total")).select(
        "cluster", F.col("best.label_key").alias("suggested_label"), (-F.col("best.order") / F.col("total")).alias("confidence")),
        "suggestions")
    labelled = store.write(scored.where("new").join(suggestions, "cluster", "left").select(
        "conn_id", "cluster", "is_outlier", "suggested_label", "confidence", F.col("label_key").alias("label")), "labelled")
    equal = F.coalesce(F.col("suggested_label") == F.col("label"), F.lit(False))
    store.write(labelled.agg(F.count("*").alias("scored"), F.count_if(equal).alias("equal"),
                             F.avg(equal.cast("int")).alias("share")), "agreement")
    return labelled


#: The detector after one day: each cluster's weight and centroid, and sums over
#: the day's records that were nearest to it. The model before the first day has no day.
DAY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("weight", T.LongType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("scored", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("flagged", T.LongType()),
    T.StructField("frozen_distance", T.DoubleType()),
    T.StructField("frozen_flagged", T.LongType()),
])


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.expr(f"cast(floor(unix_seconds({time}) / 86400) as int)"))


def _read_day(spark: SparkSession, path: str) -> list:
    """The rows of a stored day by cluster; none if it was not finished."""
    try:
        return spark.read.schema(DAY_SCHEMA).parquet(path).orderBy("cluster").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _write_day(spark: SparkSession, path: str, rows: list[tuple]) -> list:
    """Write a day as one file, which is there whole or not at all, and return it as read back."""
    spark.createDataFrame(rows, DAY_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return _read_day(spark, path)


def update_centroids(vectors: DataFrame, detector: FrozenDetector, state: list, day) -> list[tuple]:
    """Score a day's ``scaled`` vectors with the centroids in ``state``, then move these to the new means.

    A centroid counts as the mean of ``weight`` records, to which those of
    the day are added.
    """
    centroids = np.array([r["centroid"] for r in state])
    scored = assign_nearest(vectors, centroids, "scaled", squared=False)
    scored = assign_nearest(scored, detector.centroids, "scaled", "frozen_cluster", "frozen_distance", squared=False)
    sums = {r["cluster"]: r for r in scored.groupBy("cluster").agg(
        Summarizer.sum(array_to_vector("scaled")).alias("total"), F.count("*").alias("scored"),
        F.sum("distance").alias("distance"), F.count_if(F.col("distance") > detector.threshold).alias("flagged"),
        F.sum("frozen_distance").alias("frozen_distance"),
        F.count_if(F.col("frozen_distance") > detector.threshold).alias("frozen_flagged")).collect()}
    rows = []
    for old in state:
        cluster, weight, new = old["cluster"], old["weight"], sums.get(old["cluster"])
        if new is None:
            rows.append((day, cluster, weight, old["centroid"], 0, 0.0, 0, 0.0, 0))
            continue
        moved = (weight * np.array(old["centroid"]) + new["total"].toArray()) / (weight + new["scored"])
        rows.append((day, cluster, weight + new["scored"], moved.tolist(), new["scored"], new["distance"],
                     new["flagged"], new["frozen_distance"], new["frozen_flagged"]))
    return rows


def daily_detector_update(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          cutoff: datetime = HOLDOUT_START, root: str | None = None) -> DataFrame:
    """Move the detector's centroids with each new day's records, and compare it with the frozen one.

    Each day is scored with the centroids that the day before left. Its
    outcome is stored under a hash of the starting model and of all records
    so far. A run thus takes up the last stored day, counts none twice, and
    repeats the days from the first one whose records have changed.
    """
    path = model_path or frozen_detector(spark, data_dir, root=root)
    detector = FrozenDetector.load(spark, path, CATEGORICAL_COLUMNS)
    kept = connection_rows(spark, data_dir, require_categories=True).select(
        utc_day("start_ts").alias("day"), "start_ts", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
    later = kept.where(F.col("start_ts") >= F.lit(cutoff))

    def vectors(records: DataFrame) -> DataFrame:
        return detector.scaler.transform(frozen_features(records, detector.encoder)[0]).select("scaled")

    # One row for each day.
    content = F.sum(F.xxhash64(*later.columns).cast("decimal(38,0)"))
    days = later.groupBy("day").agg(F.count("*"), content).orderBy("day").collect()
    key = hashlib.sha256(f"{path}|{cutoff.isoformat()}".encode()).hexdigest()
    folders = [key]
    for day in days:
        key = hashlib.sha256("|".join([key, *map(str, day)]).encode()).hexdigest()
        folders.append(key)
    folders = [ArtifactStore(spark, "connection_detector_days", root, run_id=f).path for f in folders]

    state = _read_day(spark, folders[0])
    if not state:
        fitting = assign_nearest(vectors(kept.where(F.col("start_ts") < F.lit(cutoff))), detector.centroids, "scaled")
        sizes = {r[0]: r[1] for r in fitting.groupBy("cluster").count().collect()}
        state = _write_day(spark, folders[0], [(None, i, sizes.get(i, 0), c.tolist(), 0, 0.0, 0, 0.0, 0)
                                               for i, c in enumerate(detector.centroids)])
    done = 0
    while done < len(days) and (stored := _read_day(spark, folders[done + 1])):
        state, done = stored, done + 1
    store = ArtifactStore(spark, "daily_detector_update", root)
    if done < len(days):
        # Parted by day, so that each day's pass reads its own records only.
        waiting = store.write(later.where(F.col("day") >= F.lit(days[done]["day"])), "waiting", by=("day",))
        for folder, (day, *_) in zip(folders[done + 1:], days[done:]):
            rows = update_centroids(vectors(waiting.where(F.col("day") == F.lit(day))), detector, state, day)
            state = _write_day(spark, folder, rows)
    every = spark.read.schema(DAY_SCHEMA).parquet(*folders).where("day is not null")
    total = {c: F.sum(c) for c in ("scored", "distance", "flagged", "frozen_distance", "frozen_flagged")}
    return store.write(every.groupBy("day").agg(
        total["scored"].alias("scored"), (total["distance"] / total["scored"]).alias("mean_distance"),
        total["flagged"].alias("flagged"), (total["frozen_distance"] / total["scored"]).alias("frozen_mean_distance"),
        total["frozen_flagged"].alias("frozen_flagged")), "days")
