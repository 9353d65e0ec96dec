"""Streaming scoring of connection records with a frozen detector.

The detector (encoder, scaler, centroids, threshold) is fitted once in
batch and written to storage; the stream loads it at start and scores each
arriving record with a projection and the nearest-centroid kernel. Scoring
holds no state, so a record's verdict does not depend on batch boundaries,
arrival order or lateness, and the exactly-once file sink writes each
verdict once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.detector import FrozenDetector
from farpoint.plans.connections import frozen_detector, frozen_features, kept_connections
from farpoint.sources.tables import CATEGORICAL_COLUMNS, CONN_RECORDS_SCHEMA
from farpoint.streaming.common import await_all, start_file_sink, stream_folder, stream_table
from farpoint.streaming.replay import is_late, replay_arrivals
from farpoint.workspace import ArtifactStore

VERDICT_COLUMNS = ["conn_id", "start_ts", "cluster", "distance", "is_outlier"]
VERDICT_SCHEMA = T.StructType([
    T.StructField("conn_id", T.LongType()), T.StructField("start_ts", T.TimestampType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType()),
    T.StructField("is_outlier", T.BooleanType()),
])


def start_connection_scoring(spark: SparkSession, data_dir: str, model_path: str,
                             folder: str | None = None, max_files_per_trigger: int | None = None,
                             processing_time: str | None = None, detector: FrozenDetector | None = None):
    """Start scoring ``conn_records`` as a stream; returns (query, folder).

    ``detector`` is the one at ``model_path``, if the caller has it loaded.
    """
    detector = detector or FrozenDetector.load(spark, model_path, CATEGORICAL_COLUMNS)
    base = stream_folder(spark, "streaming_connection_scoring",
                         f"{data_dir}/conn_records|{model_path}", folder)
    records = stream_table(spark, data_dir, "conn_records", CONN_RECORDS_SCHEMA, max_files_per_trigger)
    kept = kept_connections(records, require_categories=True)
    feats, _ = frozen_features(kept, detector.encoder)
    verdicts = detector.score(feats.select("conn_id", "start_ts", "features")).select(*VERDICT_COLUMNS)
    query = start_file_sink(verdicts, f"{base}/verdicts", f"{base}/_checkpoints/verdicts",
                            processing_time=processing_time)
    return query, base


def streaming_connection_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                 folder: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every connection record once with the frozen detector, as a stream.

    Without ``model_path`` the stream loads the frozen detector of these
    records (fitted once on the records before the hold-out start, then
    reused; see ``frozen_detector``).
    """
    path = model_path or frozen_detector(spark, data_dir)
    query, base = start_connection_scoring(spark, data_dir, path, folder, max_files_per_trigger)
    await_all([query])
    return spark.read.schema(VERDICT_SCHEMA).parquet(f"{base}/verdicts")


def late_connection_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            root: str | None = None) -> DataFrame:
    """The verdict on each late record as it arrived, beside the one it gets in the order of start times.

    A record is late from a minute after its start. The stream takes each
    day's late records after the others of that day, so it has scored records
    that started after them. A ``same_verdict`` that is false would mean that
    the detector depends on the order of records.
    """
    path = model_path or frozen_detector(spark, data_dir, root=root)
    detector = FrozenDetector.load(spark, path, CATEGORICAL_COLUMNS)
    store = ArtifactStore(spark, "late_connection_scoring", root)
    delivered = replay_arrivals(spark, data_dir, store, lambda feed: start_connection_scoring(
        spark, feed, path, store.path, detector=detector)[0], late_apart=True)
    arrived = spark.read.schema(VERDICT_SCHEMA).parquet(store.table_path("verdicts"))

    ordered = kept_connections(delivered, require_categories=True).repartitionByRange("start_ts").sortWithinPartitions("start_ts")
    feats, _ = frozen_features(ordered, detector.encoder)
    scored = store.write(detector.score(feats.select("conn_id", "start_ts", "arrived_ts", "features")).drop("features"),
                         "verdicts_in_start_order")
    verdict = ["cluster", "distance", "is_outlier"]
    on_time = scored.where(is_late()).select("conn_id", "arrived_ts", *(F.col(c).alias(f"on_time_{c}") for c in verdict))
    apart = F.abs(F.col("distance") - F.col("on_time_distance"))
    same = ((F.col("cluster") == F.col("on_time_cluster")) & (F.col("is_outlier") == F.col("on_time_is_outlier"))
            & (apart <= 1e-9 * F.greatest("distance", "on_time_distance")))
    return store.write(arrived.join(on_time, "conn_id").select(
        "conn_id", "start_ts", "arrived_ts", *verdict, *(f"on_time_{c}" for c in verdict), same.alias("same_verdict")),
        "late_records")
