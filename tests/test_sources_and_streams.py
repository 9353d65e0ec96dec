"""Raw feed parsing, quarantine reasons, and streams that resume exactly."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from farpoint.sources.connection_text import parsed_lines, quarantined_connections, typed_connections
from farpoint.sources.sales_text import classify_sales_lines, quarantined_sales, typed_sales
from farpoint.sources.tables import CONN_LINES_SCHEMA, TXN_TEXT_SCHEMA
from farpoint.streaming.ingest import ingested_sales, start_line_validation, start_sales_ingest
from farpoint.streaming.common import await_all

# Made-up sales feed lines covering each rule of the loader.
SALES_LINES = [
    "wk_id;trans_dt;fcc_cd;shop_cd;trans_typ_nbr;trans_qty;trans_amt;label",
    "201716;20170328;265861;02904;10;2;9.01;1",
    " 201716 , 20170328 , 265861 , 49249 , 10 , 2 , 9.1 , 1 \r",
    "201716,20170328,265861,49249,90,-2,-9.01,1",
    "",
    "   ",
    "201707,20170212,7844",
    "201716,20170328,265861,49249,10,2,n/a,1",
    "201716,20170328,265861,49249,10,2,9.01,1," + "x" * 3000,
    "201716,20170328,99999999999,49249,10,2,9.01,1",
    "201716,20170328,265861,49249,10,2,NaN,1",
]
SALES_STATUS = ["header", "valid", "valid", "valid", "blank", "blank", "field_count",
                "not_numeric", "field_count", "not_numeric", "not_numeric"]


def _sales_df(spark, lines, start=0):
    rows = [(start + i, "feed/a.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TXN_TEXT_SCHEMA)


def test_sales_lines_are_classified_once_each(spark):
    df = classify_sales_lines(_sales_df(spark, SALES_LINES))
    got = [r["status"] for r in df.orderBy("line_id").collect()]
    assert got == SALES_STATUS
    typed = typed_sales(df).orderBy("line_id").collect()
    assert typed[0]["shop_cd"] == 2904
    assert typed[1]["trans_amt"] == 9.1 and typed[1]["label"] == 1
    assert typed[2]["trans_qty"] == -2
    bad = quarantined_sales(df).collect()
    assert len(typed) + len(bad) + 1 == len(SALES_LINES)


# Made-up connection lines: one good record, then broken variants of it.
GOOD = ("31,tcp,http,SF,617,4321,0,0,0,2,0,1,0,0,0,0,0,1,0,0,0,0,3,14,0.07,0.00,0.21,0.00,"
        "0.67,0.33,0.05,17,23,0.74,0.09,0.13,0.02,0.00,0.00,0.06,0.00,normal.")
CONN_LINES = [
    GOOD,
    GOOD + "\r",
    "",
    ",".join(GOOD.split(",")[:40]),
    GOOD + "," + GOOD,
    GOOD.replace("617", "?", 1),
    GOOD.replace(",0.13,", ",NaN,", 1),
    GOOD.replace(",http,", ",,", 1),
    GOOD.replace("4321", "43.5", 1),
]
CONN_REASONS = {2: "blank", 3: "field_count", 4: "field_count", 5: "not_numeric",
                6: "not_numeric", 7: "not_numeric", 8: "not_numeric"}


def _conn_df(spark, lines, start=0, src="capture/a.data"):
    return spark.createDataFrame([(start + i, src, line) for i, line in enumerate(lines)],
                                 CONN_LINES_SCHEMA)


def test_connection_lines_typed_and_quarantined(spark):
    df = _conn_df(spark, CONN_LINES)
    typed = typed_connections(df).orderBy("line_id").collect()
    assert [r["line_id"] for r in typed] == [0, 1]
    assert typed[1]["label"] == "normal." and typed[0]["src_bytes"] == 617
    bad = {r["line_id"]: (r["reason"], r["field_count"]) for r in quarantined_connections(df).collect()}
    assert {k: v[0] for k, v in bad.items()} == CONN_REASONS
    assert bad[2][1] == 0 and bad[3][1] == 40 and bad[4][1] == 84


def test_numeric_rule_accepts_fractional_counts_and_empty_categories(spark):
    got = {r["line_id"] for r in parsed_lines(_conn_df(spark, CONN_LINES)).collect()}
    assert got == {0, 1, 7, 8}


def _write_parts(folder, name, frames):
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    for i, frame in enumerate(frames):
        frame.to_parquet(os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet"), index=False)


def test_sales_stream_resumes_without_loss_or_repeats(spark, scratch):
    data = os.path.join(scratch, "data")
    out = os.path.join(scratch, "stream")
    frames = []
    for j in range(3):
        frames.append(pd.DataFrame({
            "line_id": [j * 100 + i for i in range(len(SALES_LINES))],
            "file_name": [f"feed/{j}.csv"] * len(SALES_LINES),
            "line_no": list(range(1, len(SALES_LINES) + 1)),
            "line": SALES_LINES,
        }).astype({"line_no": "int32"}))
    _write_parts(data, "txn_text", frames[:2])
    query, base = start_sales_ingest(spark, data, out, max_files_per_trigger=1)
    await_all([query])
    first = ingested_sales(spark, base).where("status = 'valid'").count()
    _write_parts(data, "txn_text", frames)
    query, base = start_sales_ingest(spark, data, out, max_files_per_trigger=1)
    await_all([query])
    lines = ingested_sales(spark, base)
    sales, quarantine = lines.where("status = 'valid'"), lines.where("status not in ('valid', 'header')")
    assert lines.count() == 3 * len(SALES_LINES) and quarantine.where("line is null").isEmpty()
    assert first == 2 * 3
    assert sales.count() == 3 * 3 == sales.select("line_id").distinct().count()
    assert quarantine.count() == 3 * 7 == quarantine.select("line_id").distinct().count()


def test_line_stream_tallies_every_line_once(spark, scratch):
    data = os.path.join(scratch, "data")
    frames = [pd.DataFrame({"line_id": [j * 100 + i for i in range(len(CONN_LINES))],
                            "src_file": [f"capture/{j}.data"] * len(CONN_LINES),
                            "line": CONN_LINES}) for j in range(2)]
    _write_parts(data, "conn_lines", frames)
    query, base = start_line_validation(spark, data, os.path.join(scratch, "s"), 1)
    await_all([query])
    query, base = start_line_validation(spark, data, os.path.join(scratch, "s"), 1)
    await_all([query])
    from farpoint.streaming.ingest import line_outcomes
    tallies = {(r["src_file"], r["outcome"]): r["lines"] for r in line_outcomes(spark, base).collect()}
    assert tallies[("capture/0.data", "valid")] == 2
    assert tallies[("capture/1.data", "not_numeric")] == 4
    assert sum(tallies.values()) == 2 * len(CONN_LINES)
    assert spark.read.parquet(f"{base}/lines").where(F.col("src_file").isNull()).count() == 0
