"""Session helpers: shipping this package to Python workers.

Operators that run Python on executors (Arrow-batched kernels) need the
package importable there. ``ship_package`` does what ``--py-files`` does:
it zips the package once per driver process and adds it to the SparkContext,
which serves it to every executor. Clusters that install the package on
their executors can skip it by setting ``farpoint.ship.package=false``.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_ZIP_PATH: str | None = None
_SHIPPED: set[str] = set()


def _package_zip() -> str:
    global _ZIP_PATH
    if _ZIP_PATH and os.path.exists(_ZIP_PATH):
        return _ZIP_PATH
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="farpoint-pkg-")
    path = os.path.join(out_dir, "farpoint.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    _ZIP_PATH = path
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``farpoint`` importable in this session's Python workers."""
    if (spark.conf.get("farpoint.ship.package", "true") or "true").lower() == "false":
        return
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        sc.addPyFile(_package_zip())
        _SHIPPED.add(key)
