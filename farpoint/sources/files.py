"""Readers for delimited and plain text files.

The jobs in ``farpoint.plans`` read Parquet tables, but feeds often arrive
as files. These readers turn them into the same DataFrames:

* ``read_delimited``: headerless delimited files with a declared schema
  (no inference pass), or with inferred types named by position;
* ``read_sales_csv`` and ``read_connection_csv``: the two record layouts;
* ``read_lines``: one row per text line, with its source file, ready for
  the raw-line parsers and quarantines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.sources.tables import CONN_RECORDS_SCHEMA, TXN_LINES_SCHEMA

# A sales record as delivered: the typed sales columns without txn_id.
SALES_CSV_SCHEMA = T.StructType([f for f in TXN_LINES_SCHEMA.fields if f.name != "txn_id"])
# A connection record as delivered: the 42 fields without conn_id and start_ts.
CONNECTION_CSV_SCHEMA = T.StructType(
    [f for f in CONN_RECORDS_SCHEMA.fields if f.name not in ("conn_id", "start_ts")])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   names: list[str] | None = None, sep: str = ",", header: bool = False,
                   mode: str = "FAILFAST") -> DataFrame:
    """Read delimited files.

    With ``schema`` the types are fixed and no inference pass runs. Without
    it, types are inferred and the columns are named by position from
    ``names``. ``mode`` is FAILFAST by default so that a malformed record
    stops the read; quarantine such feeds with the raw-line parsers instead.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("mode", mode)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    return df.toDF(*names) if names else df


def read_sales_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless sales records: wk_id, trans_dt, fcc_cd, shop_cd,
    trans_typ_nbr, trans_qty, trans_amt, label."""
    return read_delimited(spark, path, SALES_CSV_SCHEMA, sep=sep)


def read_connection_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 42-field connection records."""
    return read_delimited(spark, path, CONNECTION_CSV_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: src_file, line.

    Spark's text reader splits on \\n, \\r\\n and \\r, so the lines carry no
    line terminator.
    """
    return spark.read.text(path).select(F.input_file_name().alias("src_file"),
                                        F.col("value").alias("line"))
