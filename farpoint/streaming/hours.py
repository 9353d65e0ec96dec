"""Outlying connections per hour and service, kept right as late records arrive.

Each batch adds its own counts to a table, and the report sums them. A late
record adds to the hour in which it started, however long ago that was, so
there is no state to keep, no watermark and no record too late. The file
sink commits the counts of a batch once, also across restarts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.detector import FrozenDetector
from farpoint.plans.connections import frozen_detector, frozen_features, kept_connections
from farpoint.session import ship_package
from farpoint.sources.tables import CATEGORICAL_COLUMNS
from farpoint.streaming.common import start_file_sink, stream_table
from farpoint.streaming.replay import ARRIVED_RECORDS_SCHEMA, replay_arrivals
from farpoint.workspace import ArtifactStore

#: Hours are counted from 1970 in UTC.
COUNTS_SCHEMA = "hour long, service string, scored long, late long, flagged long"


def hour_counts(scored: DataFrame) -> DataFrame:
    """Counts per hour and service of each Arrow batch of scored records, without a shuffle."""
    def run(batches):
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(["hour", "service"]).aggregate(
                [(c, "sum") for c in ("scored", "late", "flagged")])
            yield from sums.select(["hour", "service", "scored_sum", "late_sum", "flagged_sum"]).rename_columns(
                ["hour", "service", "scored", "late", "flagged"]).to_batches()

    ship_package(scored.sparkSession)
    hour = F.expr("cast(floor(unix_seconds(start_ts) / 3600) as long)")
    late = F.col("arrived_ts") >= F.timestamp_seconds((hour + 1) * 3600)
    return scored.select(hour.alias("hour"), "service", F.lit(1).cast("long").alias("scored"),
                         late.cast("long").alias("late"), F.col("is_outlier").cast("long").alias("flagged")
                         ).mapInArrow(run, COUNTS_SCHEMA)


def start_hourly_counts(spark: SparkSession, feed: str, detector: FrozenDetector, folder: str,
                        max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start counting the feed's records with a frozen detector; the same ``folder`` resumes."""
    records = stream_table(spark, feed, "conn_records", ARRIVED_RECORDS_SCHEMA, max_files_per_trigger)
    feats, _ = frozen_features(kept_connections(records, require_categories=True), detector.encoder)
    scored = detector.score(feats.select("start_ts", "arrived_ts", "service", "features"))
    return start_file_sink(hour_counts(scored), f"{folder}/counts", f"{folder}/_checkpoints/counts",
                           processing_time=processing_time)


def hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The hours as far as the stream in ``folder`` has counted; read it again for later corrections."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts")
    sums = counts.groupBy("hour", "service").agg(*(F.sum(c).alias(c) for c in ("scored", "late", "flagged")))
    return sums.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "service", "scored", "late",
                       "flagged", (F.col("flagged") / F.col("scored")).alias("flag_rate"))


def hourly_service_outliers(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            root: str | None = None) -> DataFrame:
    """Per hour and service: connections scored, those that arrived after the hour, and outlying ones.

    The records are replayed as a stream, one day of arrivals after the
    other, and scored with the frozen detector.
    """
    path = model_path or frozen_detector(spark, data_dir, root=root)
    detector = FrozenDetector.load(spark, path, CATEGORICAL_COLUMNS)
    store = ArtifactStore(spark, "hourly_service_outliers", root)
    replay_arrivals(spark, data_dir, store, lambda feed: start_hourly_counts(spark, feed, detector, store.path))
    return hourly_report(spark, store.path)
