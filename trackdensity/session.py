"""Session helpers: a local session for tests and small runs, and the shared work folder.

Jobs that write intermediate or output files place them under the folder named by
``spark.checkpoint.dir``.  On a cluster that folder is shared storage set by the
operator; only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "trackdensity", **conf: str) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A cluster session must name one in ``spark.checkpoint.dir``.  A local session
    without one gets a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return local_path(current).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="trackdensity-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other URIs (shared stores) unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job's files."""
    base = ensure_checkpoint_dir(spark)
    # setCheckpointDir adds a per-application subfolder; keep our files beside it.
    return os.path.join(base, "trackdensity-work", f"{name}-{uuid.uuid4().hex[:12]}")


def partitions_for(table: DataFrame, rows: int = 1 << 18) -> int:
    """Number of partitions for an exchange of a stored table's rows before they are grouped, about ``rows`` in each at most.

    Rows of a few small numbers take little room in a shuffle and much more in a task that groups them, so the planner
    would merge too many of them.  Counting a Parquet table reads its footers only.
    """
    return max(target_partitions(table.sparkSession), -(-table.count() // rows))


def target_partitions(spark: SparkSession) -> int:
    """Number of partitions for short rows that generate many more (line steps, tiles) after the exchange.

    The session's own shuffle setting, so that it follows the size of the data.  It is given
    explicitly because the planner would merge such partitions by their size before they grow.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
