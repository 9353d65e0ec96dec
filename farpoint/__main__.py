"""Run one job from the command line.

    python -m farpoint sales.numeric_outlier_detection /data/warehouse
    python -m farpoint connections.mixed_outlier_detection /data/warehouse --output /data/out/mixed

The job is named as ``<module>.<function>`` under ``farpoint.plans`` (or
``farpoint.streaming``). Its result is shown, or written as Parquet with
``--output``. The Spark session comes from ``spark-submit`` or the local
defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("farpoint.plans", "farpoint.streaming")


def resolve(name: str):
    """The job function for ``<module>.<function>``."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a job as <module>.<function>, not {name!r}")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        job = getattr(module, function_name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job {name!r} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farpoint", description="Run one farpoint job.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. sales.numeric_outlier_detection")
    parser.add_argument("data_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"farpoint {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
