"""Session helpers: a configured local session and the shared work folder.

Jobs that must cut lineage or keep durable progress write under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "lakescope", conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC clock."""
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without that setting gets a fresh temporary folder;
    on a cluster the setting is required, because a machine-local folder is
    invisible to other executors and lost with its machine.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return (spark.sparkContext.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lakescope-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work folder for one job run."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
