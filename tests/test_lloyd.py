"""Fits of several k-means models in common passes, against plain NumPy."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farpoint.operators import lloyd
from farpoint.operators.assign import nearest
from farpoint.operators.kmeans import fit_all, fit_kmeans, fit_partitions, prepare_vectors
from farpoint.operators.lloyd import Block, Centres


def test_closest_centres_are_exact_where_single_precision_is_not():
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 1, (3000, 4)), rng.normal(1e6, 1, (5, 4))])
    centroids = np.vstack([rng.normal(0, 1, (40, 4)), [[1e6] * 4]])
    middle = x.mean(axis=0)
    block = Block.pack(pa.array(x.tolist()))
    ids, distances = Centres(centroids - middle, np.zeros((41, 0)), np.zeros(0, np.int64), middle).closest(block)
    want, far = nearest(x, centroids)
    assert ids.tolist() == want.tolist()
    np.testing.assert_allclose(distances, far, rtol=1e-5, atol=1e-2)


def test_models_fitted_together_have_settled_and_share_their_passes(spark):
    rng = np.random.default_rng(2)
    spots = rng.uniform(-50, 50, (6, 3))
    x = np.vstack([s + rng.normal(0, 1, (200, 3)) for s in spots])
    df = spark.createDataFrame([(r,) for r in x.tolist()], "features array<double>").repartition(3).cache()
    df.count()
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("together", "fits of six models")
    try:
        fits = fit_all(df, [(k, 100, 1e-9, 1) for k in (2, 3, 4, 5, 6, 7)])
        jobs = len(status.getJobIdsForGroup("together"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 3 * (max(f.iterations for f in fits) + 12)
    for fit in fits:
        ids, squared = nearest(x, fit.centroids)
        assert fit.converged and fit.sizes == np.bincount(ids).tolist()
        assert fit.cost == pytest.approx(squared.mean())
        means = np.array([x[ids == i].mean(axis=0) for i in range(len(fit.centroids))])
        np.testing.assert_allclose(fit.centroids, means, atol=1e-8)
    assert fits[4].cost < 4


def test_rare_points_get_centroids_of_their_own(spark):
    """Of five different points, three have one row among 20,000."""
    df = spark.range(20_000, numPartitions=4).select(
        F.array(F.when(F.col("id") < 3, 100.0 + F.col("id")).otherwise(F.col("id") % 2)).alias("features"))
    fit = fit_kmeans(df, 5, seed=3)
    assert sorted(fit.centroids.ravel()) == pytest.approx([0.0, 1.0, 100.0, 101.0, 102.0], abs=1e-9)


def test_larger_tables_are_fitted_in_more_partitions(spark, scratch):
    spark.range(5_000_000, numPartitions=1).select(F.rand(1).alias("x")).write.parquet(f"{scratch}/x")
    assert fit_partitions(spark.read.parquet(f"{scratch}/x")) > spark.sparkContext.defaultParallelism


def test_wide_tables_are_fitted_in_more_partitions_than_narrow_ones_of_their_size(spark, scratch):
    """Their rows grow more when they are read, and a task must not hold more of them for that."""
    rows = spark.range(400_000, numPartitions=1).select(*(F.rand(i).alias(f"x{i}") for i in range(36)))
    rows.select(F.concat(*rows.columns).alias("x")).write.parquet(f"{scratch}/narrow")
    rows.write.parquet(f"{scratch}/wide")
    size = {name: sum(f.stat().st_size for f in Path(scratch, name).glob("*.parquet")) for name in ("narrow", "wide")}
    parts = {name: fit_partitions(spark.read.parquet(f"{scratch}/{name}")) for name in size}
    assert parts["wide"] / size["wide"] > 3 * parts["narrow"] / size["narrow"]


def test_prepared_features_reach_python_as_arrays(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "id int, features array<double>")
    prepared = prepare_vectors(df, "features", ("id",))
    assert prepared.schema["vec"].dataType.typeName() == "array"
    assert sorted(map(tuple, prepared.collect())) == [(1, [1.0, 2.0]), (2, [3.0, 4.0])]
    prepared.unpersist()


def test_large_fits_start_near_where_they_end(spark, monkeypatch):
    rng = np.random.default_rng(3)
    spots = rng.uniform(-50, 50, (12, 2))
    x = np.repeat(spots, 500, axis=0) + rng.normal(0, 6, (6000, 2))
    df = spark.createDataFrame([(r,) for r in x.tolist()], "features array<double>").repartition(3).cache()
    first, run = {}, lloyd._pass

    def passes(blocks, models, work, add, indexed=False):
        sums = run(blocks, models, work, add, indexed)
        if work is lloyd._cluster_sums and sums[lloyd._COMPARED] == len(x):
            rows = sums[0, 0]
            # Centres keep their numbers times -2.
            now = models[0].factors[:-1].T / -2 + models[0].middle
            first.setdefault(start, np.square(rows[:, 1:] / rows[:, :1] - now).sum())
        return sums

    monkeypatch.setattr(lloyd, "_pass", passes)
    for start in (len(x), 1000):
        monkeypatch.setattr(lloyd, "_START_ROWS", start)
        ((found, steps),) = lloyd.fit_models(df, "features", [(20, 300, 1e-9, 1)])
        ids, _ = nearest(x, found)
        np.testing.assert_allclose(found, [x[ids == i].mean(axis=0) for i in range(20)], atol=1e-8)
    assert first[1000] < first[len(x)] / 2


def _compared(centroids: np.ndarray) -> Centres:
    return Centres(centroids, np.zeros((len(centroids), 0)), np.zeros(0, np.int64), np.zeros(centroids.shape[1]))


def test_rows_keep_their_centroid_uncompared_while_little_has_moved():
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(0, 1, (20_000, 4)), rng.normal(0, 300, (50, 4))])
    before = np.vstack([rng.normal(0, 1, (60, 4)), rng.normal(0, 300, (8, 4))])
    # Those far away move far, the others hardly.
    now = before + rng.normal(0, 0.01, before.shape)
    now[60:] += rng.normal(0, 20, (8, 4))
    block, limits = Block.pack(pa.array(x.tolist())), lloyd._limits(before)
    block.known = {0: _compared(before).known(block, limits)}
    centres = _compared(now)
    centres.moves = lloyd._moves(before, now, limits)
    ids, compared = centres.nearest_of(block, 0)
    assert ids.tolist() == nearest(x, now)[0].tolist()
    assert compared < len(x) / 2


def test_fits_of_large_tables_end_with_the_same_centroids(spark, monkeypatch):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(r,) for r in rng.normal(0, 1, (3000, 3)).tolist()], "features array<double>").repartition(3).cache()
    plan, found = [(12, 25, 1e-9, 1), (30, 25, 1e-9, 2)], []
    for least in (10_000, 0):
        monkeypatch.setattr(lloyd, "_KNOWN_ROWS", least)
        found.append(lloyd.fit_models(df, "features", plan))
    for (one, steps), (other, others) in zip(*found):
        assert steps == others
        np.testing.assert_allclose(one, other, atol=1e-12)


def test_models_that_differ_in_when_they_stop_are_fitted_once(spark, monkeypatch):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(r,) for r in rng.normal(0, 1, (600, 2)).tolist()], "features array<double>").repartition(2).cache()
    plan, started, start = [(9, 4, 1e-4, 1), (9, 30, 1e-9, 1)], [], lloyd.starting_centroids
    monkeypatch.setattr(lloyd, "starting_centroids", lambda blocks, ks, *rest: started.extend(ks) or start(blocks, ks, *rest))
    both = lloyd.fit_models(df, "features", plan)
    assert started == [9]
    for (one, steps), item in zip(both, plan):
        ((alone, others),) = lloyd.fit_models(df, "features", [item])
        assert steps == others
        np.testing.assert_allclose(one, alone, atol=1e-12)


def test_single_precision_leaves_ties_to_the_lower_id():
    x = np.array([[0.5, 0.0], [1e6 + 0.5, 0.0], [0.25, 3.0], [np.nan, 1.0]])
    centroids = np.array([[1.0, 0.0], [0.0, 0.0], [1e6 + 1, 0.0], [1e6, 0.0]])
    ids, distances = nearest(x, centroids)
    assert ids[:3].tolist() == [0, 2, 1]
    assert distances[:3].tolist() == [0.25, 0.25, 9.0625] and np.isnan(distances[3])


@pytest.mark.parametrize("sparse", [False, True])
def test_rows_are_compared_with_the_centroids_around_them_only(monkeypatch, sparse):
    rng = np.random.default_rng(8)
    spots = rng.uniform(-50, 50, (80, 3))
    x = np.hstack([np.repeat(spots, 100, axis=0) + rng.normal(0, 1, (8000, 3)), np.zeros((8000, 5 if sparse else 0))])
    if sparse:
        x[np.arange(8000), rng.integers(3, 8, 8000)] = 1.0
    centroids = x[rng.permutation(8000)[:120]]
    centroids[7] = centroids[3]
    kind, places = np.zeros(8000, np.int32), np.empty((1, 0), np.int64)
    if sparse:
        kind, places = x[:, 3:].argmax(axis=1).astype(np.int32), np.arange(5)[:, None]
    block = Block(x[:, :3], kind, places, np.ones(places.shape), x.shape[1])
    middle = x[:, :3].mean(axis=0)
    centres = Centres(centroids[:, :3] - middle, centroids[:, 3:], np.arange(x.shape[1] - 3), middle)
    pairs, few, every = [], Centres._rank_few, Centres._rank
    monkeypatch.setattr(Centres, "_rank_few", lambda self, rows, columns: (
        pairs.append(len(rows.quick) * len(columns)), few(self, rows, columns))[1])
    monkeypatch.setattr(Centres, "_rank", lambda self, rows: (pairs.append(len(rows.quick) * 120), every(self, rows))[1])

    apart = np.sqrt(np.square(x[:, None] - centroids).sum(axis=2))
    want, order = apart.argmin(axis=1), np.sort(apart, axis=1)
    ids, squared = centres.closest(block)
    assert ids.tolist() == want.tolist()
    np.testing.assert_allclose(squared, np.square(order[:, 0]), rtol=1e-5, atol=1e-2)
    pairs.clear()
    hinted, _, own, gap = centres._compare(block, want, gaps=True)
    assert hinted.tolist() == want.tolist()
    assert (own >= order[:, 0]).all() and (gap <= order[:, 1] - order[:, 0] + 1e-9).all()
    assert sum(pairs) < 8000 * 120 / 3
