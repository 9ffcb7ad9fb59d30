"""Session construction and shared storage locations.

Jobs that persist tables or models write below a shared folder. On a cluster
that folder is the one named by ``spark.checkpoint.dir`` (it must be on shared
storage, since checkpoints and written tables are read back by any executor).
Only when the setting is absent, as in local runs, do we create a scratch
folder ourselves.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

_LOCAL_ROOT: str | None = None


def build_session(master: str = "local[*]", app_name: str = "barwright",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Spark checkpoints go to a per-application subfolder of it; tables, files
    and models written by jobs go below the folder itself, so that a later
    application (a scoring run after a training run) finds them. When the
    session names no folder (local runs and tests) a scratch folder is created
    for this process and registered as the checkpoint directory. On a cluster
    that would be a different disk on every machine, so there it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    global _LOCAL_ROOT
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="barwright-", dir=os.environ.get("TMPDIR", "/tmp"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_LOCAL_ROOT)
    return _LOCAL_ROOT


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job below the shared folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/jobs/{name}-{uuid.uuid4().hex[:12]}"


def table_home(spark: SparkSession, kind: str, name: str, tables_dir: str) -> str:
    """The lasting folder below the shared folder for what the job ``name`` keeps about ``tables_dir``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}/{name}/{key}"
