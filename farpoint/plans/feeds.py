"""Loading the raw text feeds, and detectors that run end to end from them.

Loading is a single projection per line: no inference pass, no shuffle.
Each job writes the tables it produces (typed rows, quarantine, model,
flagged rows) to its run folder and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.expressions import (
    double_array,
    is_blank,
    parse_double,
    parse_int,
    plain_decimal,
    strip_trailing_cr,
)
from farpoint.plans.common import DEFAULT_SEED
from farpoint.plans.connections import detect_mixed, kept_connections
from farpoint.plans.sales import detect_scaled
from farpoint.sources.connection_text import connection_outcomes, quarantined_connections, typed_connections
from farpoint.sources.sales_text import (
    SALES_TEXT_FIELDS,
    classify_sales_lines,
    line_fields,
    quarantined_sales,
    sales_outcomes,
    typed_sales,
)
from farpoint.sources.tables import CONNECTION_FIELDS, SALES_FEATURES, read_table
from farpoint.workspace import ArtifactStore


def sales_text_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed sales rows from the raw feed, one per valid line, with line identity."""
    store = ArtifactStore(spark, "sales_text_load", root)
    lines = read_table(spark, data_dir, "txn_text", spread=True)
    return store.write(typed_sales(classify_sales_lines(lines)), "sales")


def sales_text_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lines of the raw sales feed that cannot be loaded, with the reason."""
    store = ArtifactStore(spark, "sales_text_quarantine", root)
    lines = read_table(spark, data_dir, "txn_text", spread=True)
    return store.write(quarantined_sales(classify_sales_lines(lines)), "quarantine")


def connection_text_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The 42 typed connection columns of every valid raw line."""
    store = ArtifactStore(spark, "connection_text_load", root)
    lines = read_table(spark, data_dir, "conn_lines", spread=True)
    return store.write(typed_connections(lines), "connections")


def connection_line_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw connection lines that cannot be typed, with field count and reason."""
    store = ArtifactStore(spark, "connection_line_quarantine", root)
    lines = read_table(spark, data_dir, "conn_lines", spread=True)
    return store.write(quarantined_connections(lines), "quarantine")


def sales_feed_outlier_detection(spark: SparkSession, data_dir: str, k: int = 240,
                                 seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """Raw sales feed to flagged lines: load, quarantine, scale, fit, flag."""
    store = ArtifactStore(spark, "sales_feed_outlier_detection", root)
    classified = classify_sales_lines(read_table(spark, data_dir, "txn_text", spread=True))
    lines = store.write(sales_outcomes(classified), "lines", by=("status",))
    kept = typed_sales(lines).withColumn("features", double_array(SALES_FEATURES))
    result = detect_scaled(spark, kept, store, k=k, seed=seed)
    result.scored.unpersist()
    return result.flagged.select("line_id", *SALES_TEXT_FIELDS, "cluster", "distance")


def deliver_sales_files(spark: SparkSession, data_dir: str, store: ArtifactStore) -> str:
    """Write the raw feed as delimited files, one folder ``file_name=<name>`` each; returns the folder above.

    A large file has several parts, which follow one another in line order.
    """
    lines = read_table(spark, data_dir, "txn_text").repartitionByRange("file_name", "line_no")
    folder = store.table_path("delivered")
    (lines.sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.partitionBy("file_name").option("lineSep", "\n").text(folder))
    return folder


def read_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name and line of every line delivered below ``folder``."""
    return spark.read.schema("line string, file_name string").option("lineSep", "\n").text(folder)


def detect_in_sales_files(spark: SparkSession, folder: str, store: ArtifactStore, k: int = 240,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Delivered files of sales lines to flagged lines, with the file each came from.

    The flagged lines are also written as comma-separated text.
    """
    lines = store.write(sales_outcomes(classify_sales_lines(read_sales_files(spark, folder))), "lines", by=("status",))
    typed = lines.where("status = 'valid'").select("file_name", *SALES_TEXT_FIELDS)
    result = detect_scaled(spark, typed.withColumn("features", double_array(SALES_FEATURES)), store, k=k, seed=seed)
    result.scored.unpersist()
    fields = [plain_decimal(F.col(c)) if c == "trans_amt" else F.col(c).cast("string") for c in SALES_TEXT_FIELDS]
    store.write_text(result.flagged.select(F.concat_ws(",", *fields).alias("value")), "flagged_lines")
    return result.flagged.select("file_name", *SALES_TEXT_FIELDS, "cluster", "distance")


def sales_file_outlier_detection(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                                 root: str | None = None) -> DataFrame:
    """Deliver the raw feed as files, then run the sales detector from those files alone."""
    store = ArtifactStore(spark, "sales_file_outlier_detection", root)
    return detect_in_sales_files(spark, deliver_sales_files(spark, data_dir, store), store, k, seed)


def file_type_report(files: DataFrame) -> DataFrame:
    """Per file and field position: which type the values have, and how many won't load.

    Lines, missing and empty count the file's lines without headers and
    blank lines. The type is the first of int, bigint, double and string that
    fits all values; misfits do not fit the column that belongs there.
    """
    text = strip_trailing_cr("line")
    fields = line_fields(text)
    counted = files.select("file_name", fields.alias("fields"), is_blank(text).alias("blank")).where(
        ~F.col("blank") & (F.lower(F.col("fields")[0]) != "wk_id"))
    value, filled = F.col("value"), F.col("value") != ""
    fits = {"int": parse_int(value, "int").isNotNull(), "bigint": parse_int(value, "bigint").isNotNull(),
            "double": parse_double(value).isNotNull()}
    per_field = counted.select("file_name", F.posexplode("fields").alias("at", "value")).groupBy("file_name", "at").agg(
        F.count("*").alias("present"), F.count_if(~filled).alias("empty"),
        *(F.count_if(filled & fit).alias(kind) for kind, fit in fits.items()))
    sizes = counted.groupBy("file_name").agg(F.count("*").alias("lines"))
    values = F.col("present") - F.col("empty")
    kind = F.when(values == 0, F.lit(None))
    for name in fits:
        kind = kind.when(F.col(name) == values, name)
    names = F.array(*map(F.lit, SALES_TEXT_FIELDS))
    expected = F.when(F.col("name") == "trans_amt", F.col("double")).otherwise(F.col("int"))
    return (per_field.join(sizes, "file_name").withColumn("name", F.get(names, F.col("at")))
            .select("file_name", (F.col("at") + 1).alias("position"), "name", "lines",
                    (F.col("lines") - F.col("present")).alias("missing"), "empty", kind.otherwise("string").alias("type"),
                    F.when(F.col("name").isNotNull(), values - expected).alias("misfits")))


def sales_file_type_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Deliver the raw feed as files, load them, and report the types that each file's columns have.

    Writes ``lines`` (every delivered line with its status: typed columns, or
    the text of a line that does not load), ``accounts`` (lines per file and
    status) and ``types``.
    """
    store = ArtifactStore(spark, "sales_file_type_report", root)
    files = read_sales_files(spark, deliver_sales_files(spark, data_dir, store))
    lines = store.write(sales_outcomes(classify_sales_lines(files)), "lines", by=("status",))
    store.write(lines.groupBy("file_name", "status").agg(F.count("*").alias("lines")), "accounts")
    return store.write(file_type_report(files), "types")


def connection_feed_outlier_detection(spark: SparkSession, data_dir: str, k: int = 180,
                                      seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """Raw connection lines to flagged records: type, quarantine, encode, fit, flag."""
    store = ArtifactStore(spark, "connection_feed_outlier_detection", root)
    lines = read_table(spark, data_dir, "conn_lines", spread=True)
    outcomes = store.write(connection_outcomes(lines), "lines", by=("status",))
    kept = kept_connections(outcomes.where("status = 'valid'"), require_categories=True)
    result = detect_mixed(spark, kept, store, k=k, seed=seed, key_cols=("line_id",))
    result.scored.unpersist()
    return store.read("flagged").select("line_id", "label", "cluster", F.col("distance"))


# Expected-result SQL (DuckDB dialect) for the loaders and quarantines; tests
# compare the jobs with it over views named txn_text and conn_lines.
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT_RE = r"[+-]?[0-9]+"


def _int_ok(x: str, kind: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{_INT_RE}') AND TRY_CAST({x} AS {kind}) IS NOT NULL, false)"


def _num_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{_NUMBER_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)), false)"


_SALES_OK = " AND ".join(
    _num_ok(f"f[{i + 1}]") if name == "trans_amt" else _int_ok(f"f[{i + 1}]", "INTEGER")
    for i, name in enumerate(SALES_TEXT_FIELDS))

SALES_LINES_CLASSIFIED_SQL = rf"""
WITH t AS (SELECT line_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS txt FROM txn_text),
p AS (
  SELECT *, list_transform(CASE WHEN contains(txt, ';') THEN string_split(txt, ';')
                                ELSE string_split(txt, ',') END, lambda x: trim(x)) AS f
  FROM t
)
SELECT *,
  CASE WHEN lower(f[1]) = 'wk_id' THEN 'header'
       WHEN trim(txt) = '' THEN 'blank'
       WHEN len(f) <> 8 THEN 'field_count'
       WHEN NOT ({_SALES_OK}) THEN 'not_numeric'
       ELSE 'valid' END AS status
FROM p
"""

SALES_TEXT_LOAD_SQL = f"""
SELECT line_id, file_name, line_no,
       {", ".join(f"TRY_CAST(f[{i + 1}] AS {'DOUBLE' if n == 'trans_amt' else 'INTEGER'}) AS {n}"
                  for i, n in enumerate(SALES_TEXT_FIELDS))}
FROM ({SALES_LINES_CLASSIFIED_SQL}) WHERE status = 'valid'
"""

SALES_TEXT_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no, line, status AS reason
FROM ({SALES_LINES_CLASSIFIED_SQL}) WHERE status NOT IN ('valid', 'header')
"""


def _conn_field_ok(i: int, kind: str) -> str:
    x = f"trim(f[{i + 1}])"
    if kind == "long":
        return _int_ok(x, "BIGINT")
    if kind == "double":
        return _num_ok(x)
    return f"coalesce(length(f[{i + 1}]) > 0, false)"


CONNECTION_LINES_CLASSIFIED_SQL = rf"""
WITH t AS (SELECT line_id, src_file, line, regexp_replace(line, '\r$', '') AS txt FROM conn_lines),
p AS (SELECT *, string_split(txt, ',') AS f FROM t)
SELECT *,
  CAST(CASE WHEN trim(txt) = '' THEN 0 ELSE len(f) END AS INTEGER) AS field_count,
  CASE WHEN trim(txt) = '' THEN 'blank'
       WHEN len(f) <> 42 THEN 'field_count'
       WHEN NOT ({" AND ".join(_conn_field_ok(i, kind) for i, (_, kind) in enumerate(CONNECTION_FIELDS))})
         THEN 'not_numeric'
       ELSE 'valid' END AS status
FROM p
"""


def _conn_value(i: int, kind: str) -> str:
    if kind == "long":
        return f"TRY_CAST(trim(f[{i + 1}]) AS BIGINT)"
    if kind == "double":
        return f"TRY_CAST(trim(f[{i + 1}]) AS DOUBLE)"
    return f"f[{i + 1}]"


CONNECTION_TEXT_LOAD_SQL = f"""
SELECT line_id, {", ".join(f"{_conn_value(i, kind)} AS {name}" for i, (name, kind) in enumerate(CONNECTION_FIELDS))}
FROM ({CONNECTION_LINES_CLASSIFIED_SQL}) WHERE status = 'valid'
"""

CONNECTION_LINE_QUARANTINE_SQL = f"""
SELECT line_id, src_file, field_count, status AS reason
FROM ({CONNECTION_LINES_CLASSIFIED_SQL}) WHERE status <> 'valid'
"""

CONNECTION_LINE_PARSE_SQL = f"""
SELECT line_id, f[42] AS label,
       [{", ".join(f"CAST({_conn_value(i, kind)} AS DOUBLE)" for i, (_, kind) in enumerate(CONNECTION_FIELDS)
                   if kind != "string")}] AS features
FROM ({CONNECTION_LINES_CLASSIFIED_SQL}) WHERE status = 'valid'
"""
