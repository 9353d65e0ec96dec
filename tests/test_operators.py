"""Operators on small rows built here, with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.functions.expressions import plain_decimal
from farpoint.operators import evaluate, outliers
from farpoint.operators.assign import assign_nearest, nearest
from farpoint.operators.encoding import CategoryEncoder, frequency_index, value_dictionary
from farpoint.operators.kmeans import fit_kmeans, prepare
from farpoint.operators.sampling import bernoulli_sample, normalise_rows, project
from farpoint.operators.scaling import UnitStdScaler, ZScoreScaler


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(rows)],
                                 "id long, features array<double>")


def _column(df, name="scaled"):
    return [r[name] for r in df.orderBy("id").collect()]


def test_unit_std_scaling_keeps_values_of_unit_deviation(spark):
    df = _vectors(spark, [[1], [2], [3]])
    scaler = UnitStdScaler.fit(df, ["x"])
    assert scaler.stds[0] == pytest.approx(1.0)
    assert [v[0] for v in _column(scaler.transform(df))] == pytest.approx([1.0, 2.0, 3.0])


def test_zscore_uses_population_deviation(spark):
    df = _vectors(spark, [[1], [2], [3]])
    scaler = ZScoreScaler.fit(df, ["x"])
    got = [v[0] for v in _column(scaler.transform(df))]
    assert got == pytest.approx([-1.224744871391589, 0.0, 1.224744871391589])


def test_constant_feature_scales_to_zero_or_keeps_difference(spark):
    df = _vectors(spark, [[7], [7], [7]])
    unit = UnitStdScaler.fit(df, ["x"])
    z = ZScoreScaler.fit(df, ["x"])
    fresh = _vectors(spark, [[7], [9]])
    assert [v[0] for v in _column(unit.transform(fresh))] == [0.0, 0.0]
    assert [v[0] for v in _column(z.transform(fresh))] == [0.0, 2.0]


def test_scaling_is_invariant_to_feature_units(spark):
    a = _vectors(spark, [[1.0, 5.0], [2.0, 1.0], [4.0, 3.0]])
    b = _vectors(spark, [[100.0, 5.0], [200.0, 1.0], [400.0, 3.0]])
    sa = _column(UnitStdScaler.fit(a, ["x", "y"]).transform(a))
    sb = _column(UnitStdScaler.fit(b, ["x", "y"]).transform(b))
    assert np.allclose(sa, sb)


def test_frequency_index_and_drop_last_one_hot(spark):
    df = spark.createDataFrame([("tcp",), ("tcp",), ("udp",), ("icmp",)], "p string")
    idx = {r["value"]: r["idx"] for r in frequency_index(df, ["p"]).collect()}
    assert idx == {"tcp": 0, "icmp": 1, "udp": 2}
    enc = CategoryEncoder.fit_frequency(df, ["p"], drop_last=True)
    vecs = {r["p"]: r["v"] for r in df.select("p", enc.vector("p").alias("v")).collect()}
    assert vecs == {"tcp": [1.0, 0.0], "icmp": [0.0, 1.0], "udp": [0.0, 0.0]}


def test_value_dictionary_orders_by_bytes_and_full_one_hot(spark):
    df = spark.createDataFrame([("tcp",), ("TCP",), ("udp",), ("icmp",), (None,)], "p string")
    got = sorted((r["value"], r["idx"]) for r in value_dictionary(df, ["p"]).collect())
    assert got == [("TCP", 0), ("icmp", 1), ("tcp", 2), ("udp", 3)]
    enc = CategoryEncoder.fit_values(df, ["p"], drop_last=False)
    assert enc.width("p") == 4
    unseen = spark.createDataFrame([("sctp",)], "p string").select(enc.vector("p").alias("v")).head()
    assert unseen["v"] == [0.0, 0.0, 0.0, 0.0]


def test_threshold_counts_ties_and_inclusive_versus_strict(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 7.0), (3, 7.0), (4, 1.0)], "id int, distance double")
    t = outliers.distance_threshold(df, 2)
    assert t == 7.0
    assert outliers.flag(df, t, inclusive=True).count() == 3
    assert outliers.flag(df, t, inclusive=False).count() == 1


def test_threshold_with_fewer_rows_than_n_flags_every_row(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 7.0), (3, 1.0)], "id int, distance double")
    t = outliers.distance_threshold(df, 100)
    assert t == 1.0
    assert outliers.flag(df, t).count() == 3


def test_threshold_rejects_empty_input(spark):
    df = spark.createDataFrame([], "id int, distance double")
    with pytest.raises(ValueError):
        outliers.distance_threshold(df, 100)


def test_top_distances_ranks_with_tie_breaker(spark):
    df = spark.createDataFrame([(5, 2.0), (3, 2.0), (1, 9.0)], "conn_id int, d double")
    rows = outliers.top_distances(df, 2, "d", ["conn_id"]).orderBy("rank").collect()
    assert [(r["rank"], r["conn_id"]) for r in rows] == [(1, 1), (2, 3)]


def test_entropy_matches_known_value(spark):
    table = spark.createDataFrame([(0, "1", 99999), (0, "0", 9)], "cluster int, label string, count long")
    row = evaluate.cluster_entropy(table).head()
    assert row["entropy"] == pytest.approx(9.283419624445922e-4, rel=1e-9)


def test_weighted_entropy_of_pure_and_mixed_clusters(spark):
    scored = spark.createDataFrame([(0, "a"), (0, "a"), (1, "a"), (1, "b")], "cluster int, label string")
    table = evaluate.contingency(scored)
    per = {r["cluster"]: r["entropy"] for r in evaluate.cluster_entropy(table).collect()}
    assert per[0] == 0.0 and per[1] == pytest.approx(math.log(2))
    assert evaluate.weighted_entropy(table).head()["entropy"] == pytest.approx(math.log(2) / 2)
    members = {r["cluster"]: r["labels"] for r in evaluate.cluster_members(table).collect()}
    assert members == {0: ["a"], 1: ["a", "b"]}


def test_few_sales_rows_need_the_exact_check(spark, tiny, monkeypatch):
    """Ranking by matrix product settles nearly all rows, and agrees with brute force."""
    from farpoint.operators import assign
    from farpoint.plans.sales import sales_unit_std_scaling

    x = np.array([r["scaled"] for r in sales_unit_std_scaling(spark, tiny).collect()])
    cents = x[:: max(1, len(x) // 240)][:240]
    checked, exact = [], assign._exact
    monkeypatch.setattr(assign, "_exact", lambda rows, c: checked.append(len(rows)) or exact(rows, c))
    ids, dist = nearest(x, cents)
    d = exact(x, cents)
    assert (ids == d.argmin(axis=1)).all() and (dist == d.min(axis=1)).all()
    assert sum(checked) < 0.01 * len(x)


def test_nearest_breaks_ties_to_lower_id():
    x = np.array([[0.0, 0.0], [1.0, 0.0], [3.0, 0.0]])
    c = np.array([[2.0, 0.0], [-1.0, 0.0], [1.0, 0.0]])
    ids, dist = nearest(x, c)
    assert ids.tolist() == [1, 2, 0]
    assert dist.tolist() == [1.0, 0.0, 1.0]
    tie_ids, _ = nearest(np.array([[0.0, 0.0]]), np.array([[1.0, 0.0], [-1.0, 0.0]]))
    assert tie_ids.tolist() == [0]


def test_assignment_agrees_with_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(500, 5))
    cents = rng.normal(size=(17, 5))
    df = _vectors(spark, pts.tolist()).repartition(7)
    got = {r["id"]: (r["cluster"], r["distance"]) for r in
           assign_nearest(df, cents, "features", "cluster", "distance", squared=False).collect()}
    for i, p in enumerate(pts):
        d = np.sqrt(((cents - p) ** 2).sum(axis=1))
        assert got[i][0] == int(np.argmin(d))
        assert got[i][1] == pytest.approx(float(d.min()), rel=1e-12)


def test_assignment_rejects_ragged_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "id long, features array<double>")
    with pytest.raises(Exception):
        assign_nearest(df, np.zeros((2, 2))).collect()


def test_kmeans_recovers_separated_blobs(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [50.0, 0.0], [0.0, 50.0]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(60, 2)) for c in centres])
    df = prepare(_vectors(spark, pts.tolist()))
    fit = fit_kmeans(df, 3, max_iter=20, tol=1e-4, seed=5)
    assert fit.centroids.shape == (3, 2)
    for c in centres:
        assert np.min(np.sqrt(((fit.centroids - c) ** 2).sum(axis=1))) < 1.0
    sizes = sorted(r["count"] for r in fit.assign(df).groupBy("cluster").count().collect())
    assert sizes == [60, 60, 60]


def test_kmeans_returns_fewer_centroids_for_few_distinct_points(spark):
    df = prepare(_vectors(spark, [[1.0], [1.0], [2.0], [2.0]]))
    fit = fit_kmeans(df, 5, seed=1)
    assert fit.centroids.shape[0] <= 2


def test_bernoulli_sample_is_repeatable_under_repartitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "conn_id")
    a = {r[0] for r in bernoulli_sample(df, 0.05, 9, ["conn_id"]).collect()}
    b = {r[0] for r in bernoulli_sample(df.repartition(13), 0.05, 9, ["conn_id"]).collect()}
    assert a == b
    n, p = 20000, 0.05
    assert abs(len(a) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    c = {r[0] for r in bernoulli_sample(df, 0.05, 10, ["conn_id"]).collect()}
    assert a != c


def test_projection_rows_are_scaled_to_unit_length(spark):
    m = np.array([[3.0, 0.0, 4.0], [0.0, 2.0, 0.0]])
    norm = normalise_rows(m)
    assert np.allclose(np.sqrt((norm ** 2).sum(axis=1)), 1.0)
    df = _vectors(spark, [[1.0, 1.0]])
    row = df.select(*project(F.col("features"), norm)).head()
    assert (row["x"], row["y"], row["z"]) == pytest.approx((0.6, 1.0, 0.8))
    with pytest.raises(ValueError):
        normalise_rows(np.zeros((2, 3)))


def test_detector_on_empty_input_fails_clearly(spark, scratch):
    from farpoint.plans.sales import detect_scaled, kept_sales
    from farpoint.sources.tables import TXN_LINES_SCHEMA
    from farpoint.workspace import ArtifactStore

    empty = kept_sales(spark.createDataFrame([], TXN_LINES_SCHEMA))
    with pytest.raises(ValueError, match="no rows"):
        detect_scaled(spark, empty, ArtifactStore(spark, "empty", scratch), k=2)


def test_one_hot_of_several_thousand_values(spark):
    """The plan does not grow with the values, so this finishes in seconds."""
    n = 4000
    df = spark.range(n).selectExpr("id", "concat('s', lpad(id, 5, '0')) as service")
    enc = CategoryEncoder.fit_values(df, ["service"])
    rows = df.where("id % 401 = 0").select("id", enc.vector("service").alias("v")).collect()
    assert len(rows) == 10
    for r in rows:
        assert len(r.v) == n and r.v[r.id] == 1.0 and sum(r.v) == 1.0


def test_plain_decimals_parse_back_to_the_same_double(spark):
    values = [0.123456789012345, 520.0, 0.25, -1e-7, 1e15, 123456789012345680.0, 1e-30, 1e300, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    text = [r[0] for r in df.select(plain_decimal("v")).collect()]
    assert [float(t) for t in text] == values
    assert text[:4] == ["0.123456789012345", "520", "0.25", "-0.0000001"]


def test_preparing_a_deduplicated_table_runs_no_job(spark):
    df = spark.range(1000).selectExpr("id % 10 as x").distinct()
    spark.sparkContext.setJobGroup("prepare", "prepare")
    prepared = prepare(df)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("prepare")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert prepared.count() == 10
    prepared.unpersist()
