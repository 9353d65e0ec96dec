"""Where jobs write the tables they produce.

Every job writes its model (scale factors, dictionaries, centroids,
thresholds) and its results as Parquet tables so that they can be inspected,
reused and checked after the run. Each run gets a new folder, so a job never
overwrites or deletes anything that is already there.

The root folder is, in order of preference:

1. the ``root`` argument;
2. the session setting ``farpoint.artifacts.dir``;
3. ``<spark.checkpoint.dir>/farpoint`` (the shared folder of the cluster);
4. in local mode only, a new temporary folder, remembered in the session.

On a cluster without any of the first three settings the store refuses to
pick a folder, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ARTIFACTS_CONF = "farpoint.artifacts.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    # Set on the context instead, the folder gets a subfolder for each session; jobs share the one above.
    own = spark.sparkContext.getCheckpointDir()
    return own.rstrip("/").rsplit("/", 1)[0] if own else None


def artifacts_root(spark: SparkSession, root: str | None = None) -> str:
    """Resolve the root folder for written tables (see module docstring)."""
    if root:
        return root
    configured = _conf(spark, ARTIFACTS_CONF)
    if configured:
        return configured
    shared = checkpoint_root(spark)
    if shared:
        return shared.rstrip("/") + "/farpoint"
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="farpoint-")
        spark.conf.set(ARTIFACTS_CONF, folder)
        return folder
    raise RuntimeError(
        "No shared folder for job output: set spark.checkpoint.dir or "
        f"{ARTIFACTS_CONF} on the session."
    )


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]


class ArtifactStore:
    """A new folder for one run of one job, holding the tables it writes."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None,
                 run_id: str | None = None):
        self.spark = spark
        self.job = job
        self.run_id = run_id or new_run_id()
        self.path = f"{artifacts_root(spark, root).rstrip('/')}/{job}/{self.run_id}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as a Parquet table, parted ``by`` some columns, and return the table read back.

        Reading the written table back cuts the lineage: later steps start
        from the stored rows instead of recomputing the job.
        """
        path = self.table_path(name)
        df.write.mode("errorifexists").parquet(path, partitionBy=list(by) or None)
        return self.spark.read.parquet(path)

    def write_text(self, df: DataFrame, name: str) -> DataFrame:
        """Write a one-string-column DataFrame as text files."""
        path = self.table_path(name)
        df.write.mode("errorifexists").text(path)
        return self.spark.read.text(path)

    def write_rows(self, rows: list[dict], name: str, schema) -> DataFrame:
        """Write a small, driver-side table (model statistics, scores)."""
        return self.write(self.spark.createDataFrame(rows, schema), name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def write_json(self, obj: dict, name: str) -> str:
        """Write a small JSON document beside the tables (run parameters)."""
        path = self.table_path(name + ".json")
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        # The file system that holds the tables, which need not be this machine's.
        out = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target, False)
        try:
            out.write(bytearray(json.dumps(obj, indent=2, sort_keys=True), "utf-8"))
        finally:
            out.close()
        return path
