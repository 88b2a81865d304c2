"""Session settings and shared storage locations.

Jobs that store tables need a folder every executor can reach; a stored
table also cuts the lineage of what follows it. The folder comes from the
session: ``regflow.store.dir`` if set, else a folder under
``spark.checkpoint.dir``. Only a local session, whose tasks all share one
disk, may leave both unset; its tables go under the SQL warehouse directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "regflow.store.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "regflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables, read from the session."""
    explicit = _conf(spark, STORE_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/regflow_store"
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder that all executors share")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/regflow_store"


def input_key(*parts: str) -> str:
    """Stable short key for a set of inputs, so reruns over the same inputs find their tables."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:16]


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of a job whose stored tables persist across runs over the same inputs."""
    return f"{store_root(spark)}/{job}/{input_key(*inputs)}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; nothing else writes there."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex}"
