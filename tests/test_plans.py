"""Physical plan checks: the shapes that keep the jobs scalable.

* thresholds are a per-partition top-n merge, never a global sort;
* counts and deduplication combine map-side before any exchange;
* no row-at-a-time Python UDF, cartesian product or nested-loop join;
* parquet scans receive the null filters and read only needed columns.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from farpoint.operators import evaluate, outliers
from farpoint.plans import connections, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _assert_no_row_udfs_or_products(plan: str) -> None:
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_threshold_is_a_top_n_not_a_sort(spark):
    df = spark.range(1000).withColumn("distance", F.rand(3))
    plan = _plan(outliers.largest(df, 100))
    assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan
    values = sorted((r["distance"] for r in df.collect()), reverse=True)
    assert outliers.distance_threshold(df, 100) == values[99]


def test_contingency_combines_map_side(spark):
    scored = spark.range(10000).select((F.col("id") % 3).alias("cluster"),
                                       (F.col("id") % 7).cast("string").alias("label"))
    plan = _plan(evaluate.contingency(scored))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")


def test_sales_dedupe_pushes_filters_and_combines_map_side(spark, tiny):
    kept = sales.sales_rows(spark, tiny, dedupe=True)
    plan = _formatted(kept)
    assert "PushedFilters: [IsNotNull(wk_id)" in plan and "IsNotNull(trans_amt)" in plan
    assert plan.count("HashAggregate") >= 2
    _assert_no_row_udfs_or_products(plan)


def test_label_counts_aggregate_before_the_lookup_join(spark, tiny):
    plan = _plan(connections.label_family_rollup(spark, tiny))
    join = plan.index("BroadcastHashJoin")
    assert "partial_count" in plan[join:]
    _assert_no_row_udfs_or_products(plan)


def test_label_centroid_scoring_is_vectorised(spark, tiny):
    plan = _plan(connections.centroid_squared_distance(spark, tiny))
    assert "MapInArrow" in plan
    _assert_no_row_udfs_or_products(plan)


def test_hot_key_counts_stay_exact(spark):
    # A third of the rows share one label; counts must still be exact.
    n = 30000
    df = spark.range(n).select(
        (F.col("id") % 5).cast("int").alias("cluster"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 11).cast("string")).alias("label"))
    table = evaluate.contingency(df)
    total = table.agg(F.sum("count")).head()[0]
    hot = table.where(F.col("label") == "hot").agg(F.sum("count")).head()[0]
    assert total == n and hot == n // 3
