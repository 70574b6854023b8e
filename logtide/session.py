"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every logtide session relies on: UTC session time (all log times
# are UTC), adaptive execution with skew-join splitting, and the RocksDB state
# store that transformWithState requires.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logtide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the logtide settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


ROCKSDB_PROVIDER = SESSION_CONF["spark.sql.streaming.stateStore.providerClass"]


def use_stream_settings(spark: SparkSession) -> SparkSession:
    """Settings a stream needs when it starts: UTC, and the RocksDB state
    store that per-key stateful processors require (new queries only; a
    query keeps the store its checkpoint was created with)."""
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Log times are UTC; date formatting and parsing must not shift them.  JSON objects
    may repeat a name, which Spark refuses unless told; the last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.  Only
    a local-mode session falls back to a temporary folder; on a cluster a
    machine-local folder is not visible to executors, so an unset root fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: driver and executors share one disk.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logtide-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``logtide`` importable in Python workers (what ``--py-files`` does):
    zip the package once per context and add it.  The archive lies in the
    driver's own temporary folder; Spark sends executors a copy from there."""
    import importlib.util
    import os
    import tempfile
    import zipfile

    context = spark.sparkContext
    if id(context) in _SHIPPED:
        return
    package_dir = os.path.dirname(importlib.util.find_spec("logtide").origin)
    archive = os.path.join(tempfile.mkdtemp(prefix="logtide-pyfiles-"), "logtide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    context.addPyFile(archive)
    # Python runners started on the driver (stateful stream processors) take
    # their path from the context's worker environment, not from addPyFile.
    current = context.environment.get("PYTHONPATH")
    context.environment["PYTHONPATH"] = archive if not current else f"{archive}:{current}"
    _SHIPPED.add(id(context))
