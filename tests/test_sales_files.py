"""Delivered sales files: what is loaded from them, and the types found in them."""

from __future__ import annotations

import glob
import os

from farpoint.plans import feeds
from farpoint.workspace import ArtifactStore


def test_the_detector_loads_from_files_what_the_feed_table_holds(spark, tiny, scratch):
    out = feeds.sales_file_outlier_detection(spark, tiny, k=5, root=scratch)
    (run,) = glob.glob(f"{scratch}/sales_file_outlier_detection/*")
    lines = spark.read.parquet(f"{run}/lines")
    typed = feeds.sales_text_load(spark, tiny, scratch).drop("line_id", "line_no")
    loaded = lines.where("status = 'valid'").select(typed.columns)
    assert loaded.exceptAll(typed).isEmpty() and typed.exceptAll(loaded).isEmpty()
    bad = feeds.sales_text_quarantine(spark, tiny, scratch).select("file_name", "line", "reason")
    aside = lines.where("status not in ('valid', 'header')").select("file_name", "line", "status")
    assert aside.exceptAll(bad).isEmpty() and bad.exceptAll(aside).isEmpty()
    assert out.count() >= 100
    assert spark.read.text(f"{run}/flagged_lines").count() == out.count()


def test_a_large_file_has_several_parts_in_line_order(spark, scratch):
    # Lines made up for the test: only their order matters.
    rows = [(i, "a.csv", i + 1, f"line {i + 1:05d}") for i in range(3000)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string").repartition(7).write.parquet(
        f"{scratch}/txn_text.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folder = feeds.deliver_sales_files(spark, scratch, ArtifactStore(spark, "files", scratch))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(f"{folder}/file_name=a.csv/part-*"), key=os.path.basename)
    assert len(parts) > 1
    assert "".join(open(p).read() for p in parts).splitlines() == [r[3] for r in rows]


def test_types_and_misfits_of_each_column(spark):
    # Lines made up for the test, each with one thing to notice.
    good = "201701;20170102;100001;00012;10;3;4.5;1"
    files = {
        "a": ["wk_id;trans_dt;fcc_cd;shop_cd;trans_typ_nbr;trans_qty;trans_amt;label", good, good + "\r", "   ", "",
              "201701;20170102;;x;10;3000000000;n/a;1;extra", "201701"],
        "b": [good.replace(";", ","), "1.5,,,,,,,"],
        "only a header": ["wk_id,trans_dt"],
    }
    rows = spark.createDataFrame([(f, line) for f, lines in files.items() for line in lines], "file_name string, line string")
    found = {(r.file_name, r.position): tuple(r[2:]) for r in feeds.file_type_report(rows).collect()}
    assert {p for f, p in found if f == "a"} == set(range(1, 10)) and {p for f, p in found if f == "b"} == set(range(1, 9))
    assert {f for f, _ in found} == {"a", "b"}
    assert found["a", 1] == ("wk_id", 4, 0, 0, "int", 0)
    assert found["a", 3] == ("fcc_cd", 4, 1, 1, "int", 0)
    assert found["a", 4] == ("shop_cd", 4, 1, 0, "string", 1)
    assert found["a", 6] == ("trans_qty", 4, 1, 0, "bigint", 1)
    assert found["a", 7] == ("trans_amt", 4, 1, 0, "string", 1)
    assert found["a", 9] == (None, 4, 3, 0, "string", None)
    assert found["b", 1] == ("wk_id", 2, 0, 0, "double", 1)
    assert found["b", 2] == ("trans_dt", 2, 0, 1, "int", 0)


def test_every_delivered_line_is_accounted_for(spark, tiny, scratch):
    report = feeds.sales_file_type_report(spark, tiny, scratch)
    (run,) = glob.glob(f"{scratch}/sales_file_type_report/*")
    accounts = spark.read.parquet(f"{run}/accounts")
    assert accounts.agg({"lines": "sum"}).first()[0] == spark.read.parquet(f"{tiny}/txn_text.parquet").count()
    assert report.where("position = 1 and missing <> 0").isEmpty() and report.count() >= 8
