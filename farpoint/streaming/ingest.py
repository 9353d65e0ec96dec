"""Streaming ingest of the raw feeds into typed tables and quarantines.

Each line is classified by the same column expressions as the batch
loaders, so a stream and a batch load of the same lines agree. All lines go
to one exactly-once file sink, parted by status: valid lines are typed, and
the others form the quarantine. Each line is thus parsed once.

By default the stream processes everything available and stops
(``availableNow``); calling the job again resumes from the checkpoint and
picks up only lines that arrived since. Pass ``processing_time`` to keep it
running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.sources.connection_text import connection_outcomes
from farpoint.sources.sales_text import classify_sales_lines, sales_outcomes, typed_sales
from farpoint.sources.tables import CONN_LINES_SCHEMA, CONN_RECORDS_SCHEMA, TXN_LINES_SCHEMA, TXN_TEXT_SCHEMA
from farpoint.streaming.common import await_all, start_file_sink, stream_folder, stream_table

# Schemas of the sinks, so that an empty one still reads back.
SALES_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.IntegerType())]
    + [f for f in TXN_LINES_SCHEMA.fields if f.name != "txn_id"]
    + [T.StructField("line", T.StringType()), T.StructField("status", T.StringType())]
)
CONNECTION_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("src_file", T.StringType())]
    + [f for f in CONN_RECORDS_SCHEMA.fields if f.name not in ("conn_id", "start_ts")]
    + [T.StructField("field_count", T.IntegerType()), T.StructField("status", T.StringType())]
)


def start_sales_ingest(spark: SparkSession, data_dir: str, folder: str | None = None,
                       max_files_per_trigger: int | None = None,
                       processing_time: str | None = None):
    """Start the sales ingest; returns (query, folder)."""
    base = stream_folder(spark, "streaming_sales_ingest", f"{data_dir}/txn_text", folder)
    lines = stream_table(spark, data_dir, "txn_text", TXN_TEXT_SCHEMA, max_files_per_trigger)
    query = start_file_sink(sales_outcomes(classify_sales_lines(lines)), f"{base}/lines", f"{base}/_checkpoints/lines",
                            processing_time=processing_time, by=("status",))
    return query, base


def ingested_sales(spark: SparkSession, base: str) -> DataFrame:
    """Every line that the sales ingest in ``base`` has taken, with its status."""
    return spark.read.schema(SALES_LINES_SCHEMA).parquet(f"{base}/lines")


def streaming_sales_ingest(spark: SparkSession, data_dir: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest raw sales lines as a stream; returns the typed table."""
    query, base = start_sales_ingest(spark, data_dir, folder, max_files_per_trigger)
    await_all([query])
    return typed_sales(ingested_sales(spark, base))


def start_line_validation(spark: SparkSession, data_dir: str, folder: str | None = None,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None):
    """Start validating connection lines; returns (query, folder)."""
    base = stream_folder(spark, "streaming_line_quarantine", f"{data_dir}/conn_lines", folder)
    lines = stream_table(spark, data_dir, "conn_lines", CONN_LINES_SCHEMA, max_files_per_trigger)
    query = start_file_sink(connection_outcomes(lines), f"{base}/lines", f"{base}/_checkpoints/lines",
                            processing_time=processing_time, by=("status",))
    return query, base


def line_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """(src_file, outcome, lines) of every line validated in ``base``."""
    lines = spark.read.schema(CONNECTION_LINES_SCHEMA).parquet(f"{base}/lines")
    return lines.groupBy("src_file", F.col("status").alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))


def streaming_line_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate raw connection lines as a stream; returns per-file outcome tallies."""
    query, base = start_line_validation(spark, data_dir, folder, max_files_per_trigger)
    await_all([query])
    return line_outcomes(spark, base)
