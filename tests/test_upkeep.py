"""Jobs that use and renew the frozen connection detector, recomputed in NumPy and pandas."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farpoint.operators.detector import FrozenDetector
from farpoint.plans import connections, upkeep
from farpoint.sources.tables import CATEGORICAL_COLUMNS
from farpoint.streaming import hours, scoring
from farpoint.streaming.replay import replay_arrivals
from farpoint.workspace import ArtifactStore


@pytest.fixture(scope="module")
def model(spark, tiny, tmp_path_factory):
    """A frozen detector with few clusters, and every record with its scaled vector."""
    path = connections.frozen_detector(spark, tiny, k=6, root=str(tmp_path_factory.mktemp("model")))
    detector = FrozenDetector.load(spark, path, CATEGORICAL_COLUMNS)
    rows = connections.connection_rows(spark, tiny, require_categories=True)
    scaled = detector.scaler.transform(connections.frozen_features(rows, detector.encoder)[0])
    new = F.col("start_ts") >= F.lit(connections.HOLDOUT_START)
    table = scaled.select("conn_id", "label_key", "service", F.unix_seconds("start_ts").alias("start"),
                          new.alias("new"), "scaled").toPandas()
    return path, detector, table


def _distances(table, centroids):
    x = np.stack(table["scaled"].to_numpy())
    return np.sqrt(np.square(x[:, None, :] - centroids[None, :, :]).sum(axis=2))


def test_new_records_get_the_commonest_label_of_their_cluster(spark, tiny, scratch, model):
    path, detector, table = model
    table = table.assign(cluster=_distances(table, detector.centroids).argmin(axis=1))
    fitted = table[~table["new"]]
    expected = {}
    for cluster, labels in fitted.groupby("cluster")["label_key"]:
        counts = labels.value_counts()
        expected[cluster] = (min(counts[counts == counts.max()].index), counts.max() / len(labels))
    out = upkeep.new_record_labelling(spark, tiny, model_path=path, root=scratch).collect()
    assert {r["conn_id"] for r in out} == set(table[table["new"]]["conn_id"])
    own = table.set_index("conn_id")
    for r in out:
        assert r["cluster"] == own.at[r["conn_id"], "cluster"] and r["label"] == own.at[r["conn_id"], "label_key"]
        assert (r["suggested_label"], r["confidence"]) == pytest.approx(expected.get(r["cluster"], (None, None)))
    agreement = spark.read.parquet(glob.glob(f"{scratch}/new_record_labelling/*/agreement")[0]).first()
    assert agreement["share"] == pytest.approx(np.mean([r["suggested_label"] == r["label"] for r in out]))


def test_centroids_move_to_the_mean_of_all_their_records(spark, tiny, scratch, model):
    path, detector, table = model
    weights = np.bincount(_distances(table[~table["new"]], detector.centroids).argmin(axis=1),
                          minlength=len(detector.centroids))
    centroids, expected = detector.centroids.copy(), []
    for day, rows in table[table["new"]].groupby(table["start"] // 86400):
        moving, frozen = _distances(rows, centroids), _distances(rows, detector.centroids).min(axis=1)
        nearest, distance = moving.argmin(axis=1), moving.min(axis=1)
        expected.append((len(rows), distance.mean(), (distance > detector.threshold).sum(), frozen.mean(),
                         (frozen > detector.threshold).sum()))
        x = np.stack(rows["scaled"].to_numpy())
        for c in np.unique(nearest):
            own = x[nearest == c]
            centroids[c] = (weights[c] * centroids[c] + own.sum(axis=0)) / (weights[c] + len(own))
            weights[c] += len(own)
    out = upkeep.daily_detector_update(spark, tiny, model_path=path, root=scratch).orderBy("day").collect()
    assert len(out) == len(expected) > 2
    for row, values in zip(out, expected):
        assert tuple(row)[1:] == pytest.approx(values, rel=1e-9)
    assert out[0]["mean_distance"] == pytest.approx(out[0]["frozen_mean_distance"], rel=1e-12)


def test_days_are_counted_once_and_repeated_after_a_change(spark, tiny, scratch, model):
    """A run after a stop adds the missing days only; a changed day is counted anew with those after it."""
    records = spark.read.parquet(f"{tiny}/conn_records.parquet")
    early = records.where("unix_seconds(start_ts) < unix_seconds(timestamp '2025-02-27 00:00:00Z')")
    changed = records.where("conn_id % 50 != 0 or unix_seconds(start_ts) < unix_seconds(timestamp '2025-02-28 00:00:00Z')")

    def run(df, name, root=scratch):
        df.write.parquet(f"{scratch}/{name}/conn_records.parquet")
        return [tuple(r) for r in upkeep.daily_detector_update(
            spark, f"{scratch}/{name}", model_path=model[0], root=root).orderBy("day").collect()]

    def stored():
        return len(glob.glob(f"{scratch}/connection_detector_days/*"))

    first, days = run(early, "early"), stored()
    whole = run(records, "whole")
    assert days == len(first) + 1 and stored() == len(whole) + 1
    assert whole[:len(first)] == first
    again = run(changed, "changed")
    assert stored() == len(whole) + 1 + sum(a[0].isoformat() >= "2025-02-28" for a in again)
    for got, expected in zip(again, run(changed, "fresh", f"{scratch}/other")):
        assert got[1:] == pytest.approx(expected[1:], rel=1e-9)


def test_hours_are_corrected_by_late_records_and_survive_a_stop(spark, tiny, scratch, model):
    path, detector, table = model
    store = ArtifactStore(spark, "hours", scratch)
    totals = []

    def take(feed):
        """Stop a stream that is at work, now and then, before the next one goes on in its place."""
        if len(totals) % 9 == 0:
            query = hours.start_hourly_counts(spark, feed, detector, store.path, processing_time="0 seconds")
            query.awaitTermination(0.5)
            query.stop()
        query = hours.start_hourly_counts(spark, feed, detector, store.path, max_files_per_trigger=1)
        query.awaitTermination()
        totals.append(hours.hourly_report(spark, store.path).agg(F.sum("scored")).first()[0])
        return query

    replay_arrivals(spark, tiny, store, take)
    out = hours.hourly_report(spark, store.path).withColumn("hour", F.unix_seconds("hour_start") / 3600).toPandas()

    arrivals = spark.read.parquet(f"{tiny}/conn_arrivals.parquet").select(
        "conn_id", F.unix_seconds("arrived_ts").alias("arrived")).toPandas()
    table = table.merge(arrivals, on="conn_id")
    flags = _distances(table, detector.centroids).min(axis=1) > detector.threshold
    hour = table["start"] // 3600
    expected = pd.DataFrame({"hour": hour, "service": table["service"], "scored": 1, "flagged": flags.astype(int),
                             "late": (table["arrived"] >= (hour + 1) * 3600).astype(int)}).groupby(["hour", "service"]).sum()
    got = out.set_index(["hour", "service"])[["scored", "flagged", "late"]]
    pd.testing.assert_frame_equal(got.sort_index(), expected.sort_index(), check_dtype=False, check_index_type=False)
    # The report grows with each day of arrivals.
    assert totals == sorted(totals) and totals[0] < totals[-1] == len(table) and expected["late"].sum() > 0


def test_late_records_get_the_verdict_they_get_in_time(spark, tiny, scratch, model):
    path, detector, table = model
    out = scoring.late_connection_scoring(spark, tiny, model_path=path, root=scratch).toPandas()
    run = glob.glob(f"{scratch}/late_connection_scoring/*")[0]
    seconds = F.unix_micros("arrived_ts") - F.unix_micros("start_ts")
    late = spark.read.parquet(f"{tiny}/conn_records.parquet").join(
        spark.read.parquet(f"{tiny}/conn_arrivals.parquet"), "conn_id").where(seconds >= 60_000_000).toPandas()
    expected = table[table["conn_id"].isin(late["conn_id"])].set_index("conn_id")
    out = out.set_index("conn_id").loc[expected.index]
    assert len(out) > 0 and out["same_verdict"].all()
    distances = _distances(expected, detector.centroids)
    assert (out["cluster"] == distances.argmin(axis=1)).all()
    assert out["distance"].to_numpy() == pytest.approx(distances.min(axis=1), rel=1e-9)
    assert (out["is_outlier"] == (distances.min(axis=1) > detector.threshold)).all()
    assert spark.read.parquet(f"{run}/verdicts").count() == len(table)
