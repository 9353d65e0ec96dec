"""File readers: round trips through CSV and text, and vector assembly."""

from __future__ import annotations

import os

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from farpoint.functions.expressions import assemble
from farpoint.sources.files import read_connection_csv, read_delimited, read_lines, read_sales_csv
from farpoint.sources.tables import CONNECTION_COLUMNS, read_table


def test_sales_csv_round_trip_with_semicolons(spark, tiny, scratch):
    src = read_table(spark, tiny, "txn_lines").drop("txn_id").dropna()
    path = os.path.join(scratch, "sales_csv")
    src.write.option("sep", ";").csv(path)
    back = read_sales_csv(spark, path, sep=";")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in src.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_inferred_columns_are_named_by_position(spark, scratch):
    path = os.path.join(scratch, "tiny_csv")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("oak,007,2.25\nelm,012,-3.5\n")
    trees = read_delimited(spark, path, names=["tree", "plot", "growth"])
    assert trees.dtypes == [("tree", "string"), ("plot", "int"), ("growth", "double")]
    assert sorted(map(tuple, trees.collect())) == [("elm", 12, -3.5), ("oak", 7, 2.25)]


def test_connection_csv_and_lines_round_trip(spark, tiny, scratch):
    typed = read_table(spark, tiny, "conn_records").select(*CONNECTION_COLUMNS).dropna().limit(50)
    path = os.path.join(scratch, "conn_csv")
    typed.write.csv(path)
    back = read_connection_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, typed.collect()))
    lines = read_lines(spark, path)
    assert lines.count() == 50
    assert lines.where(F.col("src_file").isNull()).count() == 0


def test_assemble_numeric_and_vector_columns(spark):
    df = spark.createDataFrame([(Vectors.dense([3.5, -2.0]), 7, "x"), (Vectors.sparse(2, [1], [4.0]), -1, "y")],
                               ["position", "weight", "name"])
    rows = df.select(assemble(df, ["weight", "position"]).alias("f")).collect()
    assert [r["f"] for r in rows] == [[7.0, 3.5, -2.0], [-1.0, 0.0, 4.0]]


def test_command_line_resolves_and_runs_a_job(spark, tiny, scratch):
    import pytest

    from farpoint.__main__ import main, resolve
    from farpoint.plans import sales

    assert resolve("sales.sales_label_counts") is sales.sales_label_counts
    with pytest.raises(SystemExit):
        resolve("sales.no_such_job")
    out = os.path.join(scratch, "cli_out")
    main(["sales.sales_label_counts", tiny, "--output", out])
    assert spark.read.parquet(out).count() == sales.sales_label_counts(spark, tiny).count()
