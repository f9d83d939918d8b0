"""Session helpers: building a session for local runs and locating the shared
folders a job writes to.

On a cluster the session is built by the platform; jobs only *read* its
settings. ``spark.checkpoint.dir`` names the shared folder for lineage cuts
and streaming progress, and ``spark.sql.warehouse.dir`` the folder tables are
published to. A job sets its own checkpoint folder only when the session has
none (local runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings for local runs. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting guards
# against a hot route holding a large share of the rows.
LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "roadflow", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Folder that published tables live in: ``roadflow.warehouse.dir`` when
    set, else the session's SQL warehouse folder."""
    return spark.conf.get("roadflow.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, a folder under the warehouse is chosen and
    registered, so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = join_path(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    return join_path(checkpoint_dir(spark), f"roadflow-{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``file:`` intact."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out
