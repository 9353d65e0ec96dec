"""A frozen outlier detector: encoder, scaler, centroids and threshold.

The detector is fitted once, written to storage as small tables, and read
back by every job that scores with it (batch or streaming). Scoring is a
projection plus the nearest-centroid kernel, so it needs no shuffle and can
run on a stream: each record's verdict depends only on the record and the
frozen model, never on the batch it arrives in.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.assign import assign_nearest
from farpoint.operators.encoding import CategoryEncoder
from farpoint.operators.kmeans import CENTROIDS_SCHEMA, centroids_from_df
from farpoint.operators.scaling import ZScoreScaler
from farpoint.workspace import ArtifactStore

THRESHOLD_SCHEMA = T.StructType([
    T.StructField("threshold", T.DoubleType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("squared", T.BooleanType()),
    T.StructField("inclusive", T.BooleanType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("fitted_rows", T.LongType()),
])


@dataclass
class FrozenDetector:
    """Everything needed to score a record without refitting."""

    encoder: CategoryEncoder
    scaler: ZScoreScaler
    centroids: np.ndarray
    threshold: float
    top_n: int = 100
    squared: bool = False
    inclusive: bool = False
    fitted_rows: int = 0
    path: str | None = None

    def save(self, store: ArtifactStore) -> str:
        spark = store.spark
        store.write(self.encoder.to_df(spark), "dictionaries")
        store.write(self.scaler.to_df(spark), "scaler")
        rows = [(i, [float(v) for v in c]) for i, c in enumerate(self.centroids)]
        store.write(spark.createDataFrame(rows, CENTROIDS_SCHEMA), "centroids")
        store.write_rows([{"threshold": self.threshold, "top_n": self.top_n, "squared": self.squared,
                           "inclusive": self.inclusive, "k": int(self.centroids.shape[0]),
                           "fitted_rows": int(self.fitted_rows)}], "threshold", THRESHOLD_SCHEMA)
        self.path = store.path
        return store.path

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: list[str]) -> "FrozenDetector":
        dictionary = spark.read.parquet(f"{path}/dictionaries")
        encoder = CategoryEncoder.from_written(dictionary, columns, drop_last=False)
        scaler = ZScoreScaler.from_df(spark.read.parquet(f"{path}/scaler"))
        centroids = centroids_from_df(spark.read.parquet(f"{path}/centroids"))
        t = spark.read.parquet(f"{path}/threshold").head()
        return cls(encoder, scaler, centroids, float(t["threshold"]), int(t["top_n"]),
                   bool(t["squared"]), bool(t["inclusive"]), int(t["fitted_rows"]), path)

    def score(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add cluster, distance and is_outlier to rows holding ``features_col``."""
        scaled = self.scaler.transform(df, features_col, "_scaled")
        scored = assign_nearest(scaled, self.centroids, "_scaled", "cluster", "distance",
                                squared=self.squared)
        t = F.lit(self.threshold)
        verdict = (F.col("distance") >= t) if self.inclusive else (F.col("distance") > t)
        return scored.drop("_scaled").withColumn("is_outlier", verdict)
