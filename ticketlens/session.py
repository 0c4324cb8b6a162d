"""Session settings and shared-folder helpers.

Jobs run on whatever session the caller hands them. ``build_session`` exists
for local runs and tests; on a cluster the settings below belong in the
cluster's own configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on. Adaptive execution re-plans
# joins from runtime sizes (which is where broadcast decisions are checked),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ticketlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """For local sessions: use ``spark.checkpoint.dir`` if set, else a fresh local folder.

    Only ``build_session`` calls this. Jobs on a cluster read the shared
    folder the cluster names and never invent one (see ``shared_dir``).
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = tempfile.mkdtemp(prefix="ticketlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(current)
    return current


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``, for checkpoints and written job tables."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        named = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = named.get() if named.isDefined() else None
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/ticketlens-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder once and read it back.

    Used for small intermediate aggregates that several branches of one plan
    read: they are computed once, and the written copy survives lost
    executors without recomputing the lineage behind it. The frame is cached
    while it is checkpointed, so the checkpoint write reads the cache instead
    of computing the plan a second time. A frame this function already
    returned is passed through.
    """
    if getattr(df, "_ticketlens_materialized", False):
        return df
    shared_dir(df.sparkSession)
    df.persist()
    try:
        written = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    written._ticketlens_materialized = True
    return written
