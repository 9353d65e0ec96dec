"""Explicit schemas of the input tables and readers that use them.

Reading with a declared schema avoids an inference pass over the data and
pins every column's type, so a drifting file fails loudly instead of silently
changing the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven sales features, in the order the detectors use them.
SALES_FEATURES = [
    "wk_id", "trans_dt", "fcc_cd", "shop_cd", "trans_typ_nbr", "trans_qty", "trans_amt",
]

TXN_LINES_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("wk_id", T.IntegerType()),
    T.StructField("trans_dt", T.IntegerType()),
    T.StructField("fcc_cd", T.IntegerType()),
    T.StructField("shop_cd", T.IntegerType()),
    T.StructField("trans_typ_nbr", T.IntegerType()),
    T.StructField("trans_qty", T.IntegerType()),
    T.StructField("trans_amt", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
])

TXN_TEXT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The 42 fields of a connection record, in record order, with their types.
# "long" fields are counts, flags and byte totals; "double" fields are rates.
CONNECTION_FIELDS = [
    ("duration", "long"),
    ("protocol_type", "string"),
    ("service", "string"),
    ("flag", "string"),
    ("src_bytes", "long"),
    ("dst_bytes", "long"),
    ("land", "long"),
    ("wrong_fragment", "long"),
    ("urgent", "long"),
    ("hot", "long"),
    ("num_failed_logins", "long"),
    ("logged_in", "long"),
    ("num_compromised", "long"),
    ("root_shell", "long"),
    ("su_attempted", "long"),
    ("num_root", "long"),
    ("num_file_creations", "long"),
    ("num_shells", "long"),
    ("num_access_files", "long"),
    ("num_outbound_cmds", "long"),
    ("is_host_login", "long"),
    ("is_guest_login", "long"),
    ("count", "long"),
    ("srv_count", "long"),
    ("serror_rate", "double"),
    ("srv_serror_rate", "double"),
    ("rerror_rate", "double"),
    ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"),
    ("srv_diff_host_rate", "double"),
    ("dst_host_count", "long"),
    ("dst_host_srv_count", "long"),
    ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"),
    ("label", "string"),
]

CONNECTION_COLUMNS = [name for name, _ in CONNECTION_FIELDS]
CATEGORICAL_COLUMNS = ["protocol_type", "service", "flag"]
# The 38 numeric connection features, in record order.
NUMERIC_COLUMNS = [name for name, kind in CONNECTION_FIELDS if kind in ("long", "double")]
# Positions (from 0) of the numeric fields within a 42-field record.
NUMERIC_POSITIONS = [i for i, (_, kind) in enumerate(CONNECTION_FIELDS) if kind != "string"]
INTEGER_POSITIONS = [i for i, (_, kind) in enumerate(CONNECTION_FIELDS) if kind == "long"]
DOUBLE_POSITIONS = [i for i, (_, kind) in enumerate(CONNECTION_FIELDS) if kind == "double"]
DOUBLE_COLUMNS = [name for name, kind in CONNECTION_FIELDS if kind == "double"]

_SPARK_TYPES = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}

CONN_RECORDS_SCHEMA = T.StructType(
    [T.StructField("conn_id", T.LongType()), T.StructField("start_ts", T.TimestampType())]
    + [T.StructField(name, _SPARK_TYPES[kind]) for name, kind in CONNECTION_FIELDS]
)

CONN_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

CONN_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("conn_id", T.LongType()),
    T.StructField("arrived_ts", T.TimestampType()),
])

ATTACK_FAMILIES_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("family", T.StringType()),
])

SCHEMAS = {
    "txn_lines": TXN_LINES_SCHEMA,
    "txn_text": TXN_TEXT_SCHEMA,
    "conn_records": CONN_RECORDS_SCHEMA,
    "conn_arrivals": CONN_ARRIVALS_SCHEMA,
    "conn_lines": CONN_LINES_SCHEMA,
    "attack_families": ATTACK_FAMILIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    With ``spread``, a table that arrives in fewer partitions than the
    session has cores is redistributed first, so that per-row parsing runs
    on every core. Inputs that are already split keep their partitioning.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Redistribute rows round-robin when there are fewer partitions than cores."""
    cores = max(1, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
