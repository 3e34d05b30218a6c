"""Session settings the library relies on, and where jobs keep their working files."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import zipfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every keyed job needs: repeated JSON member names resolve to the
# last occurrence, and AQE re-plans joins and splits skewed partitions at run time.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def ensure_json_settings(spark: SparkSession) -> None:
    """Repeated JSON member names resolve to the last occurrence; every
    operator that parses JSON calls this on its session."""
    key = "spark.sql.variant.allowDuplicateKeys"
    if spark.conf.get(key, None) != "true":
        spark.conf.set(key, "true")


def apply_session_settings(spark: SparkSession) -> SparkSession:
    """Set the SQL options the library depends on and make the package
    importable by Python workers (idempotent)."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_HEAP_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB rather than executor heap unless the
    session chose a provider. One row per key for every key ever seen does not
    fit in heap at scale. A restarted query keeps the provider recorded in its
    checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _HEAP_STATE) == _HEAP_STATE:
        spark.conf.set(key, ROCKSDB_STATE)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """In local mode, send this package to the Python workers once per
    application when it runs from a source checkout, so functions pickled by
    reference (Arrow handlers, partition writers) import there. On a cluster
    the package is deployed with the job (``--py-files`` or an install)."""
    import keyforge

    sc = spark.sparkContext
    app = sc.applicationId
    pkg_dir = os.path.dirname(os.path.abspath(keyforge.__file__))
    if app in _SHIPPED or not sc.master.startswith("local") or "-packages" in pkg_dir:
        return
    with _SHIP_LOCK:
        if app not in _SHIPPED:
            _ship(sc, pkg_dir)
            _SHIPPED.add(app)


def _ship(sc, pkg_dir: str) -> None:
    archive = os.path.join(tempfile.mkdtemp(prefix="keyforge-pkg-"), "keyforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch data.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only when neither is set and the master is local, as in tests, a fresh local
    folder is made and registered as the checkpoint directory so later calls
    agree. On a cluster that raises: executors would write to their own disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyforge-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
