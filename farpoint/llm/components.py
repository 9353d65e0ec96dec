"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.workspace import ArtifactStore


def connected_components(links: DataFrame, out: ArtifactStore, name: str = "components") -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for each linked id but the smallest itself.

    ``links`` has two id columns. Each step first links every neighbour above
    an id to the least one around it, then does the same for those below. Long
    chains shrink by a factor with each step. The steps' tables are written to
    ``out``, so a lost executor never sends the work back to the start.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = out.write(links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
                      .distinct(), f"{name}_0")
    step, before = 0, None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        step, before = step + 1, state
        both = edges.union(edges.select("component", "id")).toDF("at", "other")
        least = both.groupBy("at").agg(F.min("other").alias("low"))
        above = (both.where("other > at").join(least, "at")
                 .select(F.col("other").alias("at"), F.least("at", "low").alias("other")).distinct())
        least = above.groupBy("at").agg(F.min("other").alias("low"))
        below = above.join(least, "at").where("other > low").select("other", "low")
        edges = out.write(below.union(least).toDF("id", "component").distinct(), f"{name}_{step}")
