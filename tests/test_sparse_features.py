"""Sparse vectors and their nearest centroids against dense ones, and the detector that uses them."""

from __future__ import annotations

import glob

import numpy as np
import pytest

from farpoint.operators.assign import nearest, nearest_sparse, tally_models
from farpoint.operators.kmeans import fit_kmeans
from farpoint.plans import connections


def test_mixed_vectors_and_their_clusters_equal_the_dense_ones(spark, tiny):
    kept = connections.connection_rows(spark, tiny, require_categories=True)
    dense = {r.conn_id: np.array(r.scaled) for r in connections.mixed_features(kept)[0].select("conn_id", "scaled").collect()}
    vectors = connections.mixed_vectors(kept, ["conn_id"])[0].cache()
    for r in vectors.collect():
        np.testing.assert_allclose(r.vec.toArray(), dense[r.conn_id], rtol=1e-12)
    fit = fit_kmeans(vectors, 9, features_col="vec", numbers=38)
    found = fit.assign(vectors, "vec").select("conn_id", "cluster", "distance").collect()
    ids, distances = nearest(np.array([dense[r.conn_id] for r in found]), fit.centroids)
    assert [r.cluster for r in found] == ids.tolist()
    np.testing.assert_allclose([r.distance for r in found], distances, rtol=1e-9, atol=1e-9)
    assert fit.sizes == np.bincount(ids).tolist()


def test_sparse_kernel_equals_the_dense_one_and_gives_ties_to_the_lower_id():
    rng = np.random.default_rng(3)
    x = np.zeros((500, 60))
    x[:, :4] = rng.normal(5000, 1, (500, 4))
    x[np.arange(500), rng.integers(4, 60, 500)] = 1
    x[7, 4:] = 0
    centroids = x[rng.choice(500, 20)]
    centroids[11] = centroids[3]
    row, place = np.nonzero(x[:, 4:])
    ids, distances = nearest_sparse(x[:, :4], row, place + 4, x[row, place + 4], centroids)
    want, far = nearest(x, centroids)
    assert ids.tolist() == want.tolist() and 11 not in ids
    np.testing.assert_allclose(distances, far, rtol=1e-9, atol=1e-9)


def test_one_pass_over_many_models_equals_one_pass_each(spark, tiny):
    rows = connections.connection_rows(spark, tiny).select("features", "label_key").cache()
    data = rows.collect()
    x, labels = np.array([r.features for r in data]), np.array([r.label_key for r in data])
    models = [x[:3], x[5:12]]
    found = tally_models(rows, models, "features", "label_key").collect()
    assert len({(r.model, r.cluster, r.label) for r in found}) == len(found)
    for r in found:
        ids, distances = nearest(x, models[r.model])
        own = distances[(ids == r.cluster) & (labels == r.label)]
        assert (r.rows, r.squared) == (len(own), pytest.approx(own.sum(), rel=1e-9))
        assert r.distance == pytest.approx(np.sqrt(own).sum(), rel=1e-9)


def test_a_fit_caches_its_rows_once(spark, tiny, scratch, monkeypatch):
    """While the sales detector fits, one cached table exists."""
    from farpoint.operators import kmeans
    from farpoint.plans import sales

    spark.catalog.clearCache()
    cached, fit_once = [], kmeans.fit_once

    def watched(*args, **named):
        fit = fit_once(*args, **named)
        cached.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return fit

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(kmeans, "fit_once", watched)
    sales.numeric_outlier_detection(spark, tiny, k=5, root=scratch)
    assert cached[0] - before == 1
