"""Detectors checked by brute force against the tables they write.

Each job is run with a small k; its written scale factors, centroids and
threshold are then read back and every output row is recomputed in NumPy.
"""

from __future__ import annotations

import glob
import json
import os

import numpy as np
import pytest

from farpoint.plans import connections, feeds, lines, sales
from farpoint.sources.tables import SALES_FEATURES


def _run_folder(root: str, job: str) -> str:
    runs = sorted(glob.glob(os.path.join(root, job, "*")))
    assert runs, f"no run folder for {job}"
    return runs[-1]


def _nearest(x, c):
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def _centroids(spark, path):
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["cluster"])
    return np.array([r["centroid"] for r in rows]), [r["size"] for r in rows] if "size" in rows[0] else None


def test_numeric_detector_agrees_with_written_model(spark, tiny, scratch):
    out = sales.numeric_outlier_detection(spark, tiny, k=8, root=scratch).collect()
    run = _run_folder(scratch, "numeric_outlier_detection")
    factors = sorted(spark.read.parquet(f"{run}/scale_factors").collect(), key=lambda r: r["pos"])
    std = np.array([r["std"] or 0.0 for r in factors])
    cents, sizes = _centroids(spark, f"{run}/centroids")
    kept = spark.read.parquet(f"{tiny}/txn_lines.parquet").dropna(subset=SALES_FEATURES).dropDuplicates()
    rows = kept.collect()
    x = np.array([[float(r[c]) for c in SALES_FEATURES] for r in rows])
    scaled = np.where(std > 0, x / np.where(std > 0, std, 1.0), 0.0)
    ids, dist = _nearest(scaled, cents)
    assert sum(sizes) == len(rows)
    assert np.bincount(ids, minlength=len(cents)).tolist() == sizes
    threshold = np.sort(dist)[::-1][min(100, len(dist)) - 1]
    expected = {r["txn_id"] for r, d in zip(rows, dist) if d >= threshold - 1e-9}
    assert {r["txn_id"] for r in out} == expected
    assert len(out) >= min(100, len(rows))
    by_id = {r["txn_id"]: (i, d) for r, i, d in zip(rows, ids, dist)}
    for r in out:
        assert r["cluster"] == by_id[r["txn_id"]][0]
        assert r["distance"] == pytest.approx(by_id[r["txn_id"]][1], rel=1e-9)
    meta = json.load(open(f"{run}/run.json"))
    assert meta["flagged"] == len(out)


def test_mixed_detector_agrees_with_written_model(spark, tiny, scratch):
    out = connections.mixed_outlier_detection(spark, tiny, k=6, root=scratch).collect()
    run = _run_folder(scratch, "mixed_outlier_detection")
    cents, sizes = _centroids(spark, f"{run}/centroids")
    scaled = {r["conn_id"]: r["features"] for r in
              connections.mixed_feature_vectors(spark, tiny).collect()}
    ids = sorted(scaled)
    x = np.array([scaled[i] for i in ids])
    assert x.shape[1] == cents.shape[1]
    near, dist = _nearest(x, cents)
    assert sum(sizes) == len(ids)
    threshold = np.sort(dist)[::-1][min(100, len(dist)) - 1]
    assert {r["conn_id"] for r in out} == {i for i, d in zip(ids, dist) if d >= threshold - 1e-9}
    index = {i: (c, d) for i, c, d in zip(ids, near, dist)}
    for r in out:
        assert r["cluster"] == index[r["conn_id"]][0]
        assert r["distance"] == pytest.approx(index[r["conn_id"]][1], rel=1e-9)


def test_raw_line_detector_uses_strict_euclidean_threshold(spark, tiny, scratch):
    out = lines.raw_line_outlier_detection(spark, tiny, k=6, root=scratch).collect()
    run = _run_folder(scratch, "raw_line_outlier_detection")
    cents, _ = _centroids(spark, f"{run}/centroids")
    stats = sorted(spark.read.parquet(f"{run}/means_and_deviations").collect(), key=lambda r: r["pos"])
    mean = np.array([r["mean"] for r in stats])
    std = np.array([r["std"] for r in stats])
    vec = {r["line_id"]: r["features"] for r in lines.line_one_hot_full(spark, tiny).collect()}
    ids = sorted(vec)
    x = np.array([vec[i] for i in ids])
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), x - mean)
    _, sq = _nearest(z, cents)
    dist = np.sqrt(sq)
    threshold = np.sort(dist)[::-1][min(100, len(dist)) - 1]
    assert {r["line_id"] for r in out} == {i for i, d in zip(ids, dist) if d > threshold + 1e-12}
    text = spark.read.text(f"{run}/flagged_lines").collect()
    # A text file cannot keep a line's own trailing carriage return.
    assert sorted(r["value"] for r in text) == sorted(r["line"].removesuffix("\r") for r in out)


def test_frozen_detector_scores_later_records_without_refitting(spark, tiny, scratch):
    path = connections.fit_frozen_detector(spark, tiny, k=5, root=scratch)
    first = connections.new_record_scoring(spark, tiny, model_path=path).collect()
    again = connections.new_record_scoring(spark, tiny, model_path=path).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    threshold = spark.read.parquet(f"{path}/threshold").head()["threshold"]
    for r in first:
        assert r["is_outlier"] == (r["distance"] > threshold)
    evaluation = connections.held_out_detector_evaluation(spark, tiny, model_path=path).collect()
    assert sum(r["scored"] for r in evaluation) == len(first)
    assert sum(r["flagged"] for r in evaluation) == sum(r["is_outlier"] for r in first)


def test_sales_feed_detector_accounts_for_every_line(spark, tiny, scratch):
    out = feeds.sales_feed_outlier_detection(spark, tiny, k=5, root=scratch).collect()
    run = _run_folder(scratch, "sales_feed_outlier_detection")
    lines = {r["status"]: r["count"] for r in spark.read.parquet(f"{run}/lines").groupBy("status").count().collect()}
    typed, bad = lines["valid"], sum(n for status, n in lines.items() if status not in ("valid", "header"))
    total = spark.read.parquet(f"{tiny}/txn_text.parquet").count()
    headers = sum(r["line"].strip().lower().startswith("wk_id") for r in
                  spark.read.parquet(f"{tiny}/txn_text.parquet").collect())
    assert headers > 0 and typed + bad + headers == total
    assert len(out) >= min(100, typed)


def test_hit_tally_counts_agree(spark, tiny, scratch):
    rows = sales.detector_hit_tally(spark, tiny, ks=[2, 4], root=scratch).collect()
    assert [r["k"] for r in sorted(rows, key=lambda r: r["k"])] == [2, 4]
    run = _run_folder(scratch, "detector_hit_tally")
    std = np.array([r["std"] for r in spark.read.parquet(f"{run}/scale_factors").orderBy("pos").collect()])
    kept = spark.read.parquet(f"{tiny}/txn_lines.parquet").dropna(subset=SALES_FEATURES).distinct().collect()
    x = np.array([[float(r[c]) for c in SALES_FEATURES] for r in kept]) / std
    outlier = np.array([r["label"] == 0 for r in kept])
    for r in rows:
        _, d = _nearest(x, _centroids(spark, f"{run}/centroids_k{r['k']}")[0])
        flagged = d >= np.sort(d)[-100] * (1 - 1e-12)
        assert (r["flagged"], r["hits"], r["known"]) == (flagged.sum(), (flagged & outlier).sum(), outlier.sum())
        assert r["precision"] == pytest.approx(r["hits"] / r["flagged"])


def test_frozen_detector_is_fitted_once_and_reused(spark, tiny, scratch):
    first = connections.frozen_detector(spark, tiny, k=4, root=scratch)
    second = connections.frozen_detector(spark, tiny, k=4, root=scratch)
    assert first == second
    assert connections.frozen_detector(spark, tiny, k=5, root=scratch) != first


def test_changed_records_get_a_new_frozen_detector(spark, tiny, scratch):
    """A changed table is not scored with the old model, and a partial folder is passed over."""
    records = spark.read.parquet(f"{tiny}/conn_records.parquet")
    paths = []
    for run, part in enumerate((records, records.where("conn_id % 2 = 0"))):
        folder = f"{scratch}/data{run}"
        part.write.parquet(f"{folder}/conn_records.parquet")
        paths.append(connections.frozen_detector(spark, folder, k=3, root=scratch))
    assert paths[0] != paths[1]
    partial = connections.frozen_detector(spark, tiny, k=3, root=f"{scratch}/other")
    next_try = partial[:-1] + "1"
    os.rename(f"{partial}/threshold", f"{partial}/moved")
    assert connections.frozen_detector(spark, tiny, k=3, root=f"{scratch}/other") == next_try
    assert connections.frozen_detector(spark, tiny, k=3, root=f"{scratch}/other") == next_try


def test_stream_scores_match_batch_scores_once_each(spark, tiny, scratch):
    from farpoint.streaming.scoring import start_connection_scoring
    from farpoint.streaming.common import await_all

    path = connections.frozen_detector(spark, tiny, k=4, root=scratch)
    folder = os.path.join(scratch, "stream")
    query, base = start_connection_scoring(spark, tiny, path, folder)
    await_all([query])
    query, base = start_connection_scoring(spark, tiny, path, folder)
    await_all([query])
    streamed = spark.read.parquet(f"{base}/verdicts")
    assert streamed.count() == streamed.select("conn_id").distinct().count()
    assert streamed.count() == connections.connection_rows(spark, tiny, require_categories=True).count()
    batch = {r["conn_id"]: r for r in connections.new_record_scoring(spark, tiny, model_path=path).collect()}
    got = {r["conn_id"]: r for r in streamed.collect() if r["conn_id"] in batch}
    assert set(got) == set(batch)
    for cid, r in got.items():
        assert r["cluster"] == batch[cid]["cluster"]
        assert r["distance"] == pytest.approx(batch[cid]["distance"], rel=1e-12)
        assert r["is_outlier"] == batch[cid]["is_outlier"]


def test_sales_detector_scoring_uses_the_frozen_threshold(spark, tiny, scratch):
    out = sales.sales_detector_scoring(spark, tiny, k=5, root=scratch).collect()
    run = _run_folder(scratch, "sales_detector_scoring")
    meta = json.load(open(f"{run}/run.json"))
    assert out and all(r["trans_dt"] >= sales.SALES_HOLDOUT_START for r in out)
    for r in out:
        assert r["is_outlier"] == (r["distance"] >= meta["threshold"])
    cents, _ = _centroids(spark, f"{run}/centroids")
    assert max(r["cluster"] for r in out) < len(cents)


def test_flagged_shop_summary_adds_up(spark, tiny, scratch):
    rows = sales.flagged_shop_summary(spark, tiny, k=5, root=scratch).collect()
    run = _run_folder(scratch, "flagged_shop_summary")
    flagged = spark.read.parquet(f"{run}/flagged").count()
    assert sum(r["flagged"] for r in rows) == flagged
    kept = spark.read.parquet(f"{tiny}/txn_lines.parquet").dropna(subset=SALES_FEATURES).dropDuplicates()
    assert sum(r["lines"] for r in rows) == kept.count()


def test_detectors_write_a_summary_with_the_flagged_count(spark, tiny, scratch):
    out = lines.raw_line_outlier_detection(spark, tiny, k=4, root=scratch).count()
    run = _run_folder(scratch, "raw_line_outlier_detection")
    summary = spark.read.parquet(f"{run}/summary").head()
    assert summary["flagged"] == out and summary["inclusive"] is False
    assert summary["rows"] == lines.line_rows(spark, tiny).count()


def test_overview_tables_add_up_to_the_label_counts(spark, tiny, scratch):
    for job, name in [(sales.sales_cluster_overview, "sales_cluster_overview"),
                      (connections.network_cluster_overview, "network_cluster_overview")]:
        table = job(spark, tiny, root=scratch).collect()
        run = _run_folder(scratch, name)
        counts = {r["label"]: r["count"] for r in spark.read.parquet(f"{run}/label_counts").collect()}
        per_label = {}
        for r in table:
            per_label[r["label"]] = per_label.get(r["label"], 0) + r["count"]
        assert per_label == counts
        assert len(spark.read.parquet(f"{run}/centroids").collect()) == 2


def test_sample_export_values_parse_back_to_lines_and_nearest_centroid(spark, tiny, scratch):
    values = [r["value"] for r in lines.cluster_sample_export(spark, tiny, k=4, root=scratch).collect()]
    run = _run_folder(scratch, "cluster_sample_export")
    cents, _ = _centroids(spark, f"{run}/centroids")
    usable = {tuple(r["numerics"]) for r in lines.line_rows(spark, tiny).collect()}
    assert values
    for v in values:
        parts = v.split(",")
        feats = np.array([float(p) for p in parts[1:]])
        assert tuple(feats) in usable
        ids, _ = _nearest(feats[None, :], cents)
        assert int(parts[0]) == int(ids[0])


def test_projection_agrees_with_written_matrix_and_centroids(spark, tiny, scratch):
    out = {r["conn_id"]: r for r in connections.cluster_projection_3d(spark, tiny, k=4, fraction=0.2,
                                                                       root=scratch).collect()}
    run = _run_folder(scratch, "cluster_projection_3d")
    mat = sorted(spark.read.parquet(f"{run}/projection_matrix").collect(), key=lambda r: r["pos"])
    m = np.array([[r["x"], r["y"], r["z"]] for r in mat])
    assert np.allclose(np.sqrt((m ** 2).sum(axis=1)), 1.0)
    cents, _ = _centroids(spark, f"{run}/centroids")
    feats = {r["conn_id"]: np.array(r["features"]) for r in
             connections.connection_feature_vectors(spark, tiny).collect()}
    assert out
    for cid, r in out.items():
        x = feats[cid]
        assert np.allclose([r["x"], r["y"], r["z"]], x @ m, rtol=1e-9, atol=1e-6)
        assert r["cluster"] == int(_nearest(x[None, :], cents)[0][0])
    sizes = {r["cluster"]: r["sampled"] for r in spark.read.parquet(f"{run}/sample_cluster_sizes").collect()}
    assert sum(sizes.values()) == len(out)


def test_best_of_restarts_keeps_the_cheapest_start(spark, tiny, scratch):
    model = connections.kmeans_best_of_restarts(spark, tiny, k=4, restarts=3, root=scratch).collect()
    run = _run_folder(scratch, "kmeans_best_of_restarts")
    costs = [r["cost"] for r in spark.read.parquet(f"{run}/starts").collect()]
    assert len(costs) == 3
    cents = np.array([r["centroid"] for r in sorted(model, key=lambda r: r["cluster"])])
    x = np.array([r["features"] for r in connections.connection_feature_vectors(spark, tiny).collect()])
    _, d = _nearest(x, cents)
    assert float(d.mean()) == pytest.approx(min(costs), rel=1e-9)
    assert sum(r["size"] for r in model) == len(x)


def test_sweep_scores_agree_with_written_centroids(spark, tiny, scratch):
    from farpoint.operators.kmeans import prepare_vectors
    from farpoint.plans.common import sweep
    from farpoint.workspace import ArtifactStore

    store = ArtifactStore(spark, "sweep_check", scratch)
    kept = sales.sales_rows(spark, tiny).select("label", "features")
    prepared = prepare_vectors(kept, "features", ("label",))
    results = sweep(spark, prepared, [(3, "default", 20, 1e-4), (5, "tuned", 40, 1e-5)],
                    "cost", store, seed=7, features_col="vec")
    x = np.array([r["features"] for r in kept.collect()])
    for r in results:
        cents, _ = _centroids(spark, f"{store.path}/centroids_k{r['k']}_{r['setting']}")
        assert float(_nearest(x, cents)[1].mean()) == pytest.approx(r["score"], rel=1e-9)
    prepared.unpersist()


def test_stream_scores_do_not_depend_on_batches_or_order(spark, tiny, scratch):
    from farpoint.streaming.common import await_all
    from farpoint.streaming.scoring import start_connection_scoring

    path = connections.frozen_detector(spark, tiny, k=4, root=scratch)
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{tiny}/conn_records.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("start_ts", "descending")]))
    parts = os.path.join(scratch, "parts")
    os.makedirs(os.path.join(parts, "conn_records.parquet"))
    third = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * third, third),
                       os.path.join(parts, "conn_records.parquet", f"part-{i}.parquet"))
    query, base = start_connection_scoring(spark, parts, path, os.path.join(scratch, "s1"),
                                           max_files_per_trigger=1)
    await_all([query])
    batched = {r["conn_id"]: (r["cluster"], r["distance"], r["is_outlier"])
               for r in spark.read.parquet(f"{base}/verdicts").collect()}
    query, base = start_connection_scoring(spark, tiny, path, os.path.join(scratch, "s2"))
    await_all([query])
    whole = {r["conn_id"]: (r["cluster"], r["distance"], r["is_outlier"])
             for r in spark.read.parquet(f"{base}/verdicts").collect()}
    assert batched == whole
