"""Session settings and the shared workspace folder.

Every job that writes (tables, models, streaming checkpoints) writes below one
shared root.  The root is read from the session: ``spark.roomcast.workspace`` if set,
else Spark's ``spark.checkpoint.dir``, else a folder inside the SQL warehouse.
On a cluster both of the latter name shared storage, never a machine-local
temporary folder.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.roomcast.workspace"

_lock = threading.Lock()


def build_session(master: str = "local[*]", app_name: str = "roomcast", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def workspace_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables, models and checkpoints."""
    root = _conf(spark, WORKSPACE_CONF)
    if not root:
        ckpt = _conf(spark, "spark.checkpoint.dir")
        if ckpt:
            root = ckpt.rstrip("/") + "/roomcast"
    if not root:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/roomcast"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint folder; keep the cluster's if it names one."""
    sc = spark.sparkContext
    with _lock:
        current = sc.getCheckpointDir()
        if current:
            return current
        ckpt = _conf(spark, "spark.checkpoint.dir") or (workspace_root(spark) + "/checkpoints")
        sc.setCheckpointDir(ckpt)
        return sc.getCheckpointDir() or ckpt


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, so runs never see each other's writes."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def models_root(spark: SparkSession) -> str:
    """Root of the model registry, shared by all runs in the workspace."""
    return workspace_root(spark) + "/models"
