"""Feature statistics and scaling.

Statistics are computed in one aggregation over the feature vectors, so
Spark combines partial aggregates map-side and ships a single row to the
driver. The fitted scalers hold one number per
feature and apply them as literal column arithmetic.

Two scalings are offered because they give different distances:

* ``UnitStdScaler``: x / s with the sample deviation, no centring; a
  constant feature (s = 0) becomes 0.
* ``ZScoreScaler``: (x - mean) / sd with the population deviation; where
  sd = 0 the difference x - mean is kept, so a new value of a constant
  feature still moves the row.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T






def vector_moments(df: DataFrame, features_col: str = "features"):
    """(n, means, sample deviations, population deviations) of an array or vector column.

    MLlib's ``Summarizer`` folds whole vectors in one aggregate, which stays
    compact however wide the vectors are (a per-element aggregate grows with
    the width). Population deviation is the sample variance times (n-1)/n.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.linalg import VectorUDT
    from pyspark.ml.stat import Summarizer

    if not df.select(features_col).head(1):
        raise ValueError("cannot fit a scaler on no rows")
    vec = F.col(features_col)
    if not isinstance(df.schema[features_col].dataType, VectorUDT):
        vec = array_to_vector(vec)
    row = df.select(Summarizer.metrics("count", "mean", "variance").summary(vec).alias("s")).head()
    s = row["s"] if row is not None else None
    n = int(s["count"]) if s is not None else 0
    if n == 0:
        raise ValueError("cannot fit a scaler on no rows")
    means = [float(v) for v in s["mean"].toArray()]
    variances = [max(float(v), 0.0) for v in s["variance"].toArray()]
    samp = [math.sqrt(v) if n > 1 else None for v in variances]
    pop = [math.sqrt(v * (n - 1) / n) for v in variances]
    return n, means, samp, pop


def scale_array(features_col: str, divisors: list[float | None],
                offsets: list[float] | None = None, zero_when_constant: bool = True):
    """(x[i] - offset[i]) / divisor[i] for each position, as a new array.

    Where a divisor is 0 or missing the entry becomes 0 (``zero_when_constant``)
    or keeps the centred value x[i] - offset[i].
    """
    def literal(values: list[float]):
        return F.from_json(F.lit(json.dumps(values)), "array<double>")

    centred = F.col(features_col)
    if offsets is not None:
        centred = F.zip_with(centred, literal([float(v) for v in offsets]), lambda v, o: v - o)
    # A divisor of 0 marks the entries that become 0.
    constant = 0.0 if zero_when_constant else 1.0
    usable = [float(s) if s is not None and s > 0 else constant for s in divisors]
    return F.zip_with(centred, literal(usable), lambda v, d: F.when(d == 0, 0.0).otherwise(v / d))


FACTORS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("factor", T.DoubleType()),
])


@dataclass
class UnitStdScaler:
    """Divide each feature by its sample standard deviation, no centring."""

    names: list[str]
    n: int
    means: list[float]
    stds: list[float | None]

    @property
    def factors(self) -> list[float]:
        return [(1.0 / s) if (s is not None and s > 0) else 0.0 for s in self.stds]

    @classmethod
    def fit(cls, df: DataFrame, names: list[str], features_col: str = "features") -> "UnitStdScaler":
        n, means, samp, _ = vector_moments(df, features_col)
        return cls(list(names), n, means, samp)

    def transform(self, df: DataFrame, features_col: str = "features",
                  output_col: str = "scaled") -> DataFrame:
        return df.withColumn(output_col, scale_array(features_col, self.stds))

    def unscale(self, values: list[float]) -> list[float]:
        """Map a point from scaled space back to original units (0 where s = 0)."""
        return [v * s if (s is not None and s > 0) else 0.0 for v, s in zip(values, self.stds)]

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"feature": name, "pos": i, "n": self.n, "mean": self.means[i],
             "std": self.stds[i], "factor": self.factors[i]}
            for i, name in enumerate(self.names)
        ]
        return spark.createDataFrame(rows, FACTORS_SCHEMA)

    @classmethod
    def from_df(cls, df: DataFrame) -> "UnitStdScaler":
        rows = sorted(df.collect(), key=lambda r: r["pos"])
        return cls([r["feature"] for r in rows], int(rows[0]["n"]) if rows else 0,
                   [r["mean"] for r in rows], [r["std"] for r in rows])


@dataclass
class ZScoreScaler:
    """(x - mean) / population deviation, or x - mean where the deviation is 0."""

    names: list[str]
    n: int
    means: list[float]
    stds: list[float]

    @property
    def factors(self) -> list[float]:
        return [(1.0 / s) if (s is not None and s > 0) else 1.0 for s in self.stds]

    @classmethod
    def fit(cls, df: DataFrame, names: list[str], features_col: str = "features") -> "ZScoreScaler":
        n, means, _, pop = vector_moments(df, features_col)
        return cls(list(names), n, means, pop)

    def transform(self, df: DataFrame, features_col: str = "features",
                  output_col: str = "scaled") -> DataFrame:
        return df.withColumn(output_col, scale_array(features_col, self.stds, self.means,
                                                     zero_when_constant=False))

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"feature": name, "pos": i, "n": self.n, "mean": self.means[i],
             "std": self.stds[i], "factor": self.factors[i]}
            for i, name in enumerate(self.names)
        ]
        return spark.createDataFrame(rows, FACTORS_SCHEMA)

    @classmethod
    def from_df(cls, df: DataFrame) -> "ZScoreScaler":
        rows = sorted(df.collect(), key=lambda r: r["pos"])
        return cls([r["feature"] for r in rows], int(rows[0]["n"]) if rows else 0,
                   [r["mean"] for r in rows], [r["std"] for r in rows])
