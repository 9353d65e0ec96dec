"""Replaying connection records in the order in which they reached the collector."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farpoint.plans.upkeep import utc_day
from farpoint.sources.tables import CONN_ARRIVALS_SCHEMA, CONN_RECORDS_SCHEMA, read_table
from farpoint.streaming.common import await_all
from farpoint.workspace import ArtifactStore

ARRIVED_RECORDS_SCHEMA = T.StructType([*CONN_RECORDS_SCHEMA.fields, CONN_ARRIVALS_SCHEMA["arrived_ts"]])
#: A record that arrives so many seconds after its start is late.
LATE_SECONDS = 60


def is_late() -> Column:
    return F.unix_micros("arrived_ts") - F.unix_micros("start_ts") >= LATE_SECONDS * 1_000_000


def replay_arrivals(spark: SparkSession, data_dir: str, store: ArtifactStore, start: Callable[[str], StreamingQuery],
                    late_apart: bool = False) -> DataFrame:
    """Deliver the records day of arrival by day of arrival, each day once a stream has taken the one before.

    ``start`` gets the folder that holds the feed as ``conn_records`` and
    starts a stream over it that ends when it has taken all there is. With
    ``late_apart`` a day's late records follow in a delivery of their own, so
    they come after records that started later. Returns all records delivered.
    """
    arrived = read_table(spark, data_dir, "conn_records").join(read_table(spark, data_dir, "conn_arrivals"), "conn_id")
    parts = {"arrived_on": utc_day("arrived_ts"), "apart": is_late() if late_apart else F.lit(False)}
    staged = store.write(arrived.where("arrived_ts is not null").withColumns(parts), "arrivals", by=tuple(parts))
    feed = store.table_path("feed")
    # One or two rows for each day.
    for part in staged.select(*parts).distinct().orderBy(*parts).collect():
        delivery = staged.where((F.col("arrived_on") == F.lit(part["arrived_on"])) & (F.col("apart") == F.lit(part["apart"])))
        delivery.select(*ARRIVED_RECORDS_SCHEMA.names).write.mode("append").parquet(f"{feed}/conn_records.parquet")
        await_all([start(feed)])
    return staged.select(*ARRIVED_RECORDS_SCHEMA.names)
