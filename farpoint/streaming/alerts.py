"""Watching the raw sales feed with a detector fitted on the sales history.

The detector is fitted and written before the feed is read, and the feed
never changes it. Each line is parsed and judged on its own, so its verdict
depends neither on the batch nor on the order in which lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.functions.expressions import double_array
from farpoint.operators.assign import assign_nearest
from farpoint.operators.kmeans import centroids_from_df
from farpoint.operators.scaling import UnitStdScaler
from farpoint.plans.common import DEFAULT_SEED
from farpoint.plans.sales import detect_scaled, written_sales
from farpoint.sources.sales_text import classify_sales_lines, sales_outcomes
from farpoint.sources.tables import SALES_FEATURES, TXN_TEXT_SCHEMA
from farpoint.streaming.common import await_all, start_file_sink, stream_table
from farpoint.streaming.ingest import SALES_LINES_SCHEMA
from farpoint.workspace import ArtifactStore

JUDGED_LINES_SCHEMA = T.StructType(SALES_LINES_SCHEMA.fields + [
    T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType()),
    T.StructField("is_outlier", T.BooleanType()),
])


def judge_sales_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """Every raw line once: typed values and a verdict if it loads, else its text, with its status.

    ``model_path`` is the run folder of a sales detector.
    """
    read = lines.sparkSession.read
    scaler = UnitStdScaler.from_df(read.parquet(f"{model_path}/scale_factors"))
    centroids = centroids_from_df(read.parquet(f"{model_path}/centroids"))
    threshold = read.parquet(f"{model_path}/summary").first()["threshold"]
    loaded = F.col("status") == "loaded"
    outcomes = sales_outcomes(classify_sales_lines(lines)).replace("valid", "loaded", "status")
    # Lines that do not load have no features; zeros stand in for them, and what these give is removed again.
    features = F.when(loaded, double_array(SALES_FEATURES)).otherwise(F.array_repeat(F.lit(0.0), len(SALES_FEATURES)))
    scored = assign_nearest(scaler.transform(outcomes.withColumn("features", features)).drop("features"), centroids, "scaled")
    return scored.select(*outcomes.columns, F.when(loaded, F.col("cluster")).alias("cluster"),
                         F.when(loaded, F.col("distance")).alias("distance"),
                         F.when(loaded, F.col("distance") >= threshold).alias("is_outlier"))


def start_sales_alerts(spark: SparkSession, data_dir: str, model_path: str, folder: str,
                       max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start judging the feed; a restart with the same ``folder`` and model goes on where the last one stopped.

    The lines lie in ``{folder}/lines``, parted by status: ``status=loaded``
    is the table of typed lines and verdicts, the others hold what did not load.
    """
    lines = stream_table(spark, data_dir, "txn_text", TXN_TEXT_SCHEMA, max_files_per_trigger)
    return start_file_sink(judge_sales_lines(lines, model_path), f"{folder}/lines", f"{folder}/_checkpoints/lines",
                           processing_time=processing_time, by=("status",))


def sales_feed_alerts(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                      root: str | None = None) -> DataFrame:
    """A verdict on each line of the raw sales feed, by the detector fitted on the sales history.

    ``status`` is loaded, header or the reason why the line does not load;
    only loaded lines have a cluster, a squared distance and a verdict.
    """
    store = ArtifactStore(spark, "sales_feed_alerts", root)
    detect_scaled(spark, written_sales(spark, data_dir, store), store, k=k, seed=seed).scored.unpersist()
    await_all([start_sales_alerts(spark, data_dir, store.path, store.path)])
    return spark.read.schema(JUDGED_LINES_SCHEMA).parquet(store.table_path("lines")).select(
        "line_id", "file_name", "line_no", "status", "cluster", "distance", "is_outlier")
