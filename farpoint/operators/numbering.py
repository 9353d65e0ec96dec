"""Consecutive numbers for the rows of a sorted table.

A window over a whole table or a large group would put all of its rows into
one task. Here the rows are sorted by ranges, each task numbers its own
range, and the sizes of the ranges before it are added afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.workspace import ArtifactStore


def number_rows(df: DataFrame, order: list[str], store: ArtifactStore, name: str,
                within: tuple[str, ...] = (), to: str = "place", total: str = "total",
                descending: tuple[str, ...] = ()) -> DataFrame:
    """Add ``to``, the place of each row from 0, and ``total``, the number of rows.

    Both count within the rows that have equal values in ``within``; nulls are
    a value of their own and come first. Rows follow ``order`` ascending, but
    for the columns in ``descending``. Rows equal in all of these get
    different places in no set order. The sorted rows are written to ``store``
    as ``name``, so the places stay the same however often they are read.
    """
    keys = [F.desc(c) if c in descending else F.asc(c) for c in [*within, *order]]
    placed = store.write(df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")), name)
    # One row for each range and each group in it.
    sizes = placed.groupBy("_range", *within).agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    group = Window.partitionBy(*within)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = store.write(sizes.select("_range", *within, "_first", F.sum("_size").over(group).alias(total),
                                      F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")),
                         f"{name}_ranges")
    same = placed["_range"] == ranges["_range"]
    for c in within:
        same &= placed[c].eqNullSafe(ranges[c])
    return placed.join(ranges, same).select(
        *(placed[c] for c in df.columns), (F.col("_row") - F.col("_first") + F.col("_before")).alias(to), total)
