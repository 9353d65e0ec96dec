"""Distance thresholds and outlier flags.

The threshold is the n-th largest distance, counting equal values
separately. Spark finds it with a top-n per partition followed by a merge
(``TakeOrderedAndProject``), so only n values per partition move and only n
reach the driver; the rows are never globally sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("flagged", T.LongType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("inclusive", T.BooleanType()),
    T.StructField("top_n", T.IntegerType()),
])


def largest(scored: DataFrame, n: int, distance_col: str = "distance") -> DataFrame:
    """The n largest distances, equal ones counted separately."""
    return scored.select(distance_col).orderBy(F.desc(distance_col)).limit(n)


def distance_threshold(scored: DataFrame, n: int = 100, distance_col: str = "distance") -> float:
    """The n-th largest distance, or the smallest if there are fewer rows."""
    top = largest(scored, n, distance_col).collect()
    if not top:
        raise ValueError("cannot take a distance threshold over no rows")
    values = [r[0] for r in top]
    if any(v is None or v != v for v in values):
        raise ValueError("distances include null or NaN; filter such rows first")
    return float(min(values))


def flag(scored: DataFrame, threshold: float, distance_col: str = "distance",
         inclusive: bool = True) -> DataFrame:
    """Rows at (inclusive) or strictly beyond (not inclusive) the threshold."""
    d = F.col(distance_col)
    return scored.where(d >= F.lit(threshold) if inclusive else d > F.lit(threshold))


def top_distances(scored: DataFrame, n: int = 100, distance_col: str = "distance",
                  tie_breakers: list[str] | None = None) -> DataFrame:
    """The n rows with the largest distances, ranked from 1.

    Ties are broken by ``tie_breakers`` ascending so the report is
    repeatable. The rank is numbered over the n rows that the top-n kept.
    """
    order = [F.desc(distance_col)] + [F.asc(c) for c in (tie_breakers or [])]
    top = scored.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
