"""Fits, sweeps and reports recomputed in NumPy from the tables they write."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.operators import kmeans
from farpoint.operators.kmeans import KMeansFit
from farpoint.plans import connections, feeds, lines, sales, sales_review
from farpoint.sources.tables import SALES_FEATURES

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_folder(root: str, job: str) -> str:
    (run,) = glob.glob(f"{root}/{job}/*")
    return run


def nearest(x, centroids):
    d = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def centroids(spark, path):
    return np.array([r["centroid"] for r in spark.read.parquet(path).orderBy("cluster").collect()])


def entropy(ids, labels) -> float:
    """Label entropy of the clusters, weighted by their sizes."""
    total = 0.0
    for c in set(ids):
        _, n = np.unique(labels[ids == c], return_counts=True)
        total -= (n * np.log(n / n.sum())).sum()
    return total / len(ids)


@pytest.fixture(scope="module")
def inputs(spark, tiny, tmp_path_factory):
    """Each kind of vectors with its labels, as (matrix, labels)."""
    from farpoint.operators.scaling import UnitStdScaler
    from farpoint.sources.tables import NUMERIC_COLUMNS
    from farpoint.workspace import ArtifactStore

    store = ArtifactStore(spark, "inputs", str(tmp_path_factory.mktemp("inputs")))
    sold = sales.sales_rows(spark, tiny)
    conn = connections.connection_rows(spark, tiny)
    mixed = connections.mixed_features(connections.connection_rows(spark, tiny, require_categories=True))[0]
    frames = {
        "sales": sold.select("features", "label"),
        "sales scaled": UnitStdScaler.fit(sold, SALES_FEATURES).transform(sold).select("scaled", "label"),
        "connections": conn.select("features", "label_key"),
        "connections scaled": UnitStdScaler.fit(conn, NUMERIC_COLUMNS).transform(conn).select("scaled", "label_key"),
        "mixed": mixed.select("scaled", "label_key"),
        "lines": lines.line_rows(spark, tiny).select("numerics", "label"),
        "lines scaled": lines.zscored_lines(spark, tiny, store, one_hot=False)[0].select("scaled", "label"),
        "lines one-hot": lines.zscored_lines(spark, tiny, ArtifactStore(spark, "more", store.path))[0]
        .select("scaled", "label"),
    }
    found = {}
    for name, frame in frames.items():
        rows = frame.collect()
        found[name] = np.array([r[0] for r in rows]), np.array([str(r[1]) for r in rows])
    return found


SWEEPS = [
    (sales.sales_raw_cost_sweep, "sales"), (sales.sales_scaled_cost_sweep, "sales scaled"),
    (sales.sales_entropy_sweep, "sales scaled"),
    (connections.network_raw_cost_sweep, "connections"),
    (connections.network_scaled_cost_sweep, "connections scaled"),
    (connections.network_mixed_cost_sweep, "mixed"), (connections.network_mixed_entropy_sweep, "mixed"),
    (lines.line_raw_distance_sweep, "lines"), (lines.line_zscore_distance_sweep, "lines scaled"),
    (lines.line_onehot_distance_sweep, "lines one-hot"), (lines.line_onehot_entropy_sweep, "lines one-hot"),
]


@pytest.mark.parametrize("job, kind", SWEEPS, ids=lambda v: getattr(v, "__name__", v))
def test_sweep_scores_follow_from_the_written_centroids(spark, tiny, scratch, inputs, job, kind):
    extra = {"report_k": 4} if job in (sales.sales_entropy_sweep, connections.network_mixed_entropy_sweep) else {}
    out = job(spark, tiny, root=scratch, ks=[2, 5], **extra).collect()
    run = run_folder(scratch, job.__name__)
    x, labels = inputs[kind]
    assert {r["k"] for r in out} == {2, 5}
    for row in out:
        setting = row["setting"] if "setting" in row else ("tight" if kind.startswith("lines") else "tuned")
        ids, d = nearest(x, centroids(spark, f"{run}/centroids_k{row['k']}_{setting}"))
        want = {"cost": d.mean(), "distance": np.sqrt(d).mean(), "entropy": entropy(ids, labels)}
        name = job.__name__.split("_")[-2]
        assert row[name] == pytest.approx(want[name], rel=1e-7, abs=1e-9)
    if extra:
        ids, _ = nearest(x, centroids(spark, f"{run}/centroids_refit_k4"))
        table = spark.read.parquet(f"{run}/cluster_label_counts_k4").collect()
        pairs, n = np.unique([f"{i}|{v}" for i, v in zip(ids, labels)], return_counts=True)
        assert {f"{r['cluster']}|{r['label']}": r["count"] for r in table} == dict(zip(pairs, n))


@pytest.mark.parametrize("job, kind", [
    (sales.kmeans_default_fit, "sales"), (sales.kmeans_tuned_fit, "sales"), (sales.kmeans_scaled_fit, "sales scaled"),
    (connections.kmeans_mixed_fit, "mixed"), (lines.kmeans_zscore_fit, "lines one-hot"),
], ids=lambda v: getattr(v, "__name__", v))
def test_fitted_models_give_every_row_to_its_nearest_centroid(spark, tiny, scratch, inputs, job, kind):
    extra = {} if job is sales.kmeans_default_fit else {"k": 7}
    model = sorted(job(spark, tiny, root=scratch, **extra).collect())
    ids, _ = nearest(inputs[kind][0], np.array([r["centroid"] for r in model]))
    assert [r["size"] for r in model] == np.bincount(ids, minlength=len(model)).tolist()
    assert min(r["size"] for r in model) > 0


def test_a_fit_with_an_empty_cluster_is_repeated(spark, monkeypatch):
    df = spark.createDataFrame([([float(i % 3)],) for i in range(9)], "features array<double>")
    seeds = []

    def fit(vec, col, k, max_iter, tol, seed, init_steps, numbers):
        seeds.append(seed)
        last = 2.0 if seed == good else 99.0
        return KMeansFit(k, np.array([[0.0], [last], [1.0]]), seed, max_iter, tol, 1)

    monkeypatch.setattr(kmeans, "fit_once", fit)
    good = 6
    assert kmeans.fit_kmeans(df, 3, seed=5).centroids.tolist() == [[0.0], [2.0], [1.0]]
    assert seeds == [5, 6]
    good = None
    assert kmeans.fit_kmeans(df, 3, seed=5).centroids.tolist() == [[0.0], [1.0]]


def test_samples_are_repeatable_and_scored_like_all_rows(spark, tiny):
    sample = connections.bernoulli_row_sample(spark, tiny, fraction=0.3)
    ids = {r["conn_id"] for r in sample.collect()}
    total = spark.read.parquet(f"{tiny}/conn_records.parquet").count()
    assert ids == {r["conn_id"] for r in connections.bernoulli_row_sample(spark, tiny, fraction=0.3).collect()}
    assert abs(len(ids) - 0.3 * total) < 5 * (0.21 * total) ** 0.5
    counts = {}
    for r in connections.nearest_centroid_assignment(spark, tiny).collect():
        if r["conn_id"] in ids:
            counts[r["cluster"]] = counts.get(r["cluster"], 0) + 1
    out = connections.sampled_cluster_sizes(spark, tiny, fraction=0.3).collect()
    assert {r["cluster"]: r["sampled"] for r in out} == counts
    assert all(r["estimate"] == pytest.approx(r["sampled"] / 0.3) for r in out)


def test_connection_feed_detector_and_families_add_up(spark, tiny, scratch):
    out = feeds.connection_feed_outlier_detection(spark, tiny, k=4, root=scratch).collect()
    run = run_folder(scratch, "connection_feed_outlier_detection")
    loaded = {r["line_id"] for r in spark.read.parquet(f"{run}/lines").where("status = 'valid'").collect()}
    limit = spark.read.parquet(f"{run}/summary").head()["threshold"]
    assert len(out) >= 100 and {r["line_id"] for r in out} <= loaded
    assert min(r["distance"] for r in out) == limit
    families = connections.flagged_family_summary(spark, tiny, k=4, root=scratch).collect()
    run = run_folder(scratch, "flagged_family_summary")
    assert sum(r["flagged"] for r in families) == spark.read.parquet(f"{run}/flagged").count()
    assert sum(r["records"] for r in families) == spark.read.parquet(f"{run}/summary").head()["rows"]


def test_original_units_are_the_mean_of_each_cluster(spark, tiny, scratch):
    out = sorted(sales.centroid_original_units(spark, tiny, k=5, root=scratch).collect())
    run = run_folder(scratch, "centroid_original_units")
    std = np.array([r["std"] for r in spark.read.parquet(f"{run}/scale_factors").orderBy("pos").collect()])
    assert np.allclose([[r[c] for c in SALES_FEATURES] for r in out], centroids(spark, f"{run}/centroids") * std)


def test_reasons_split_the_distance_by_feature(spark, tiny, scratch):
    out = sales_review.flagged_line_reasons(spark, tiny, k=5, root=scratch).collect()
    run = run_folder(scratch, "flagged_line_reasons")
    std = np.array([r["std"] for r in spark.read.parquet(f"{run}/scale_factors").orderBy("pos").collect()])
    model = centroids(spark, f"{run}/centroids")
    assert len(out) == spark.read.parquet(f"{run}/flagged").count() >= 100
    for r in out:
        parts = (np.array([r[c] for c in SALES_FEATURES]) / std - model[r["cluster"]]) ** 2
        assert parts.sum() == pytest.approx(r["distance"]) and sum(r["shares"]) == pytest.approx(1)
        assert np.allclose(r["shares"], parts / r["distance"])
        at = int(np.argmax(r["shares"]))
        assert (r["main_feature"], r["main_share"]) == (SALES_FEATURES[at], r["shares"][at])
        assert r["expected_value"] == pytest.approx(model[r["cluster"]][at] * std[at])


def distinct_sales(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/txn_lines.parquet").dropna(subset=SALES_FEATURES).distinct().collect()
    return rows, np.array([[float(r[c]) for c in SALES_FEATURES] for r in rows])


def test_drift_is_measured_with_the_frozen_model(spark, tiny, scratch):
    out = {r["month"]: r for r in sales_review.sales_detector_drift(spark, tiny, k=5, root=scratch).collect()}
    run = run_folder(scratch, "sales_detector_drift")
    rows, x = distinct_sales(spark, tiny)
    std = np.array([r["std"] for r in spark.read.parquet(f"{run}/scale_factors").orderBy("pos").collect()])
    _, d = nearest(x / std, centroids(spark, f"{run}/centroids"))
    month = np.array([r["trans_dt"] // 100 for r in rows])
    limit = np.sort(d[month < 201707])[-100]
    assert set(out) == set(month)
    for m, r in out.items():
        own = d[month == m]
        assert (r["in_fit"], r["lines"]) == (m < 201707, len(own))
        assert r["flagged"] == (own >= limit * (1 - 1e-12)).sum()
        assert r["mean_distance"] == pytest.approx(own.mean())
        assert r["cost_ratio"] == pytest.approx(own.mean() / d[month < 201707].mean())


def test_consensus_counts_the_runs_that_flag_a_line(spark, tiny, scratch):
    out = {tuple(r)[:9]: r for r in
           sales_review.consensus_outlier_detection(spark, tiny, k=5, runs=3, root=scratch).collect()}
    run = run_folder(scratch, "consensus_outlier_detection")
    rows, x = distinct_sales(spark, tiny)
    std = np.array([r["std"] for r in spark.read.parquet(f"{run}/scale_factors").orderBy("pos").collect()])
    d = np.array([nearest(x / std, centroids(spark, f"{run}/centroids_run{i}"))[1] for i in range(3)])
    flags = (d >= np.sort(d, axis=1)[:, -100:-99] * (1 - 1e-12)).sum(axis=0)
    assert {tuple(r): n for r, n in zip(rows, flags) if n} == {key: r["runs_flagged"] for key, r in out.items()}
    for r, most in zip(rows, d.max(axis=0)):
        if tuple(r) in out:
            assert out[tuple(r)]["max_distance"] == pytest.approx(most)
    assert spark.read.parquet(f"{run}/runs").agg(F.sum("flagged")).first()[0] == flags.sum()


def test_unseen_categories_are_listed_and_stop_strict_scoring(spark, tiny, scratch):
    late = F.col("start_ts") >= F.lit(connections.HOLDOUT_START)
    records = spark.read.parquet(f"{tiny}/conn_records.parquet")
    # A made-up service that only later records have.
    changed = records.withColumn("service", F.when(late & (F.col("conn_id") % 5 == 0), " Telepathy ")
                                 .otherwise(F.col("service")))
    changed.write.parquet(f"{scratch}/data/conn_records.parquet")
    out = connections.unseen_category_check(spark, f"{scratch}/data").collect()
    kept = connections.connection_rows(spark, f"{scratch}/data", require_categories=True)
    for field in ("protocol_type", "service", "flag"):
        own = [r for r in out if r["field"] == field]
        assert sum(r["fit_records"] for r in own) == kept.where(~late).count()
        assert sum(r["new_records"] for r in own) == kept.where(late).count()
    assert "telepathy" in {r["value"] for r in out if r["unseen"]}
    model = connections.fit_frozen_detector(spark, f"{scratch}/data", k=3, root=scratch)
    with pytest.raises(ValueError, match="service 'telepathy'"):
        connections.new_record_scoring(spark, f"{scratch}/data", model_path=model, strict=True)


def test_a_stream_resumes_in_a_new_session(spark, tiny, scratch):
    """Two processes, one after the other, share only the checkpoint folder."""
    lines_in = spark.read.parquet(f"{tiny}/txn_text.parquet")
    folder = f"{scratch}/data/txn_text.parquet"
    code = f"""
from pyspark.sql import SparkSession
from farpoint.streaming.ingest import streaming_sales_ingest
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext.setCheckpointDir({scratch + "/checkpoints"!r})
out = streaming_sales_ingest(spark, {scratch + "/data"!r})
print("COUNTS", out.count(), out.select("line_id").distinct().count())
"""
    want = []
    for half in (0, 1):
        lines_in.where(F.col("line_id") % 2 == half).write.mode("append").parquet(folder)
        found = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=240)
        assert found.returncode == 0, found.stderr[-2000:]
        want.append([int(v) for v in found.stdout.split("COUNTS")[1].split()])
    whole = feeds.sales_text_load(spark, tiny, root=scratch).count()
    assert 0 < want[0][0] < whole and want[1] == [whole, whole]
