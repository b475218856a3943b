"""Session helpers: shared scratch folders and table loading."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``lumen`` importable by the Python workers of this application.

    Operators run pandas UDFs whose code lives in this package; the package is
    zipped once and added with ``addPyFile``, which distributes it to every
    executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _ship_lock:
        if key in _shipped:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(root)
        target = os.path.join(tempfile.mkdtemp(prefix="lumen-pkg-"), "lumen.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for dirpath, _, files in os.walk(root):
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(dirpath, f)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(target)
        _shipped.add(key)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder (and the setting is filled in),
    because a machine-local folder is not visible to remote executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        conf_dir = ctx_dir
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "lumen writes checkpoints and intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="lumen-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return spark.sparkContext.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
