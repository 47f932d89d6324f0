"""Session settings and the shared workspace folder.

Jobs write snapshots, tables, exports, model state and streaming checkpoints
under one *workspace*: the session setting ``segmentkit.workspace`` when a
deployment sets it, else a ``segmentkit`` folder inside the cluster's shared
``spark.checkpoint.dir``. On a cluster a job never falls back to a
machine-local folder: without either setting it stops with an error. A
session with a ``local`` master runs on one machine, so there a fresh scratch
folder becomes the checkpoint folder when none is set.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "segmentkit.workspace"

# Settings a job session should carry; the cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "segmentkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs persist."""
    value = spark.conf.get(WORKSPACE_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt and spark.sparkContext.master.startswith("local"):
        ckpt = tempfile.mkdtemp(prefix="segmentkit-")
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "No shared folder to write to: set spark.checkpoint.dir (or "
            f"{WORKSPACE_CONF}) to a folder every executor can reach."
        )
    return ckpt.rstrip("/") + "/segmentkit"


def source_namespace(tables_root: str) -> str:
    """Short stable folder name that keeps outputs of different sources apart."""
    tail = tables_root.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(tables_root.rstrip("/").encode()).hexdigest()[:10]
    return f"{tail}-{digest}"


def job_folder(spark: SparkSession, tables_root: str, kind: str) -> str:
    """Workspace folder for one kind of output of one source, e.g. 'snapshots'."""
    return f"{workspace(spark)}/{source_namespace(tables_root)}/{kind}"


def durable(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder and read from there, whatever executors are lost.

    A session without a checkpoint folder gets one below the workspace.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(frame.sparkSession) or workspace(frame.sparkSession))
    return frame.checkpoint(eager=True)
