"""Prices, cluster counts and feed alerts of the sales detector, recomputed in NumPy and pandas."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pytest

from farpoint.operators.assign import nearest
from farpoint.plans import sales, sales_prices
from farpoint.plans.feeds import sales_text_load, sales_text_quarantine
from farpoint.sources.tables import SALES_FEATURES, TXN_LINES_SCHEMA
from farpoint.streaming import alerts
from farpoint.streaming.common import await_all


def _brute_silhouettes(x, ids):
    """The definition, from all distances between rows."""
    squared = np.square(x[:, None, :] - x[None, :, :]).sum(axis=2)
    found = np.zeros(len(x))
    for i in range(len(x)):
        own = ids == ids[i]
        others = [squared[i, ids == c].mean() for c in np.unique(ids) if c != ids[i]]
        if own.sum() > 1 and others:
            a, b = squared[i, own].sum() / (own.sum() - 1), min(others)
            found[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return found


def test_price_outliers_are_measured_from_the_exact_median(spark, tiny, scratch):
    out = sales_prices.product_price_outliers(spark, tiny, k=5, root=scratch).toPandas()
    lines = pd.read_parquet(f"{tiny}/txn_lines.parquet").drop_duplicates().dropna(
        subset=["fcc_cd", "trans_qty", "trans_amt"])
    lines = lines[lines["trans_qty"] != 0]
    lines["unit_price"] = lines["trans_amt"] / lines["trans_qty"]
    lines = lines[lines["unit_price"] > 0]
    ratio = lines["unit_price"] / lines.groupby("fcc_cd")["unit_price"].transform("median")
    lines["deviation"] = np.maximum(ratio, 1 / ratio)
    limit = lines["deviation"].nlargest(100).min()
    expected = lines[lines["deviation"] >= limit * (1 - 1e-12)]
    assert sorted(out["txn_id"]) == sorted(expected["txn_id"])
    assert sorted(out["deviation"]) == pytest.approx(sorted(expected["deviation"]))
    flagged = spark.read.parquet(glob.glob(f"{scratch}/product_price_outliers/*/flagged")[0]).toPandas()
    assert set(out[out["detector_flagged"]]["txn_id"]) == set(out["txn_id"]) & set(flagged["txn_id"])


def test_lines_without_a_usable_price_are_left_out(spark, scratch):
    # Made-up lines: one product with an even number of prices, and lines that have no price.
    rows = [(i, 201701, 20170101, code, 7, 10, quantity, amount, 1) for i, (code, quantity, amount) in enumerate(
        [(5, 1, 2.0), (5, 2, 8.0), (5, -1, -3.0), (5, 1, 100.0), (5, 0, 4.0), (5, 1, -4.0), (None, 1, 1.0),
         (5, None, 1.0), (5, 1, None), (5, 1, float("nan")), (6, 3, 9.0)])]
    priced = sales_prices.with_unit_price(spark.createDataFrame(rows, TXN_LINES_SCHEMA))
    assert sorted(r["unit_price"] for r in priced.collect()) == [2.0, 3.0, 3.0, 4.0, 100.0]
    store = sales_prices.ArtifactStore(spark, "prices", scratch)
    assert {tuple(r) for r in sales_prices.usual_prices(priced, store).collect()} == {(5, 3.5), (6, 3.0)}


def test_each_feed_line_gets_one_verdict_across_restarts(spark, tiny, scratch):
    out = alerts.sales_feed_alerts(spark, tiny, k=5, root=scratch).toPandas().set_index("line_id").sort_index()
    model = glob.glob(f"{scratch}/sales_feed_alerts/*")[0]
    typed = sales_text_load(spark, tiny, root=scratch).toPandas().set_index("line_id").sort_index()
    bad = {r["line_id"]: r["reason"] for r in sales_text_quarantine(spark, tiny, root=scratch).collect()}
    assert out.index.is_unique and len(out) == spark.read.parquet(f"{tiny}/txn_text.parquet").count()
    status = {i: "loaded" if i in typed.index else bad.get(i, "header") for i in out.index}
    assert out["status"].to_dict() == status
    factors = spark.read.parquet(f"{model}/scale_factors").orderBy("pos").toPandas()["factor"].to_numpy()
    centroids = np.array([r[0] for r in spark.read.parquet(f"{model}/centroids").orderBy("cluster").select("centroid").collect()])
    threshold = spark.read.parquet(f"{model}/summary").first()["threshold"]
    ids, distance = nearest(typed[SALES_FEATURES].to_numpy(float) * factors, centroids)
    loaded = out[out["status"] == "loaded"]
    assert (loaded["cluster"] == ids).all() and loaded["distance"].to_numpy() == pytest.approx(distance, rel=1e-6)
    assert (loaded["is_outlier"] == (loaded["distance"] >= threshold)).all()
    assert out[out["status"] != "loaded"][["cluster", "distance", "is_outlier"]].isna().all(axis=None)

    # The same lines in parts: the second arrives after the stream has stopped.
    lines = spark.read.parquet(f"{tiny}/txn_text.parquet")
    for part in (0, 1):
        lines.where(f"line_id % 2 = {part}").write.mode("append").parquet(f"{scratch}/feed/txn_text.parquet")
        await_all([alerts.start_sales_alerts(spark, f"{scratch}/feed", model, f"{scratch}/alerts", max_files_per_trigger=1)])
    again = spark.read.schema(alerts.JUDGED_LINES_SCHEMA).parquet(f"{scratch}/alerts/lines").select(
        "line_id", *out.columns).toPandas().set_index("line_id").sort_index()
    pd.testing.assert_frame_equal(again, out)
