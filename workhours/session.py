"""Session settings the jobs rely on, and the shared locations they write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job expects: ANSI semantics, UTC wall clock, adaptive execution
# (partition coalescing and skew splitting), and CSV parsing that never drops
# fields it was not asked for, so malformed lines stay visible.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    # Assumed cost of opening a file when packing splits. At the 4 MB default a
    # small table scans as very few tasks; large inputs are split by
    # maxPartitionBytes either way.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a running session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "workhours") -> SparkSession:
    """A session for command-line runs and tests; clusters configure their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write only below it. When
    the session has none (a local test), one is set under the warehouse folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_id() -> str:
    """A unique, sortable name for one run's outputs: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}/{run_id()}"


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI (or the path itself)."""
    return uri[len("file:") :] if uri.startswith("file:") else uri
