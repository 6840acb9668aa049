"""Spark session defaults and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage;
it is read from the session and only filled in when it is unset (local runs
and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Local runs keep everything in the driver JVM.
LOCAL_CONF = {"spark.driver.memory": "16g"}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "refillwise",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            settings.update(LOCAL_CONF)
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared working folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session (one machine, no executors to
    lose) gets a fresh temporary folder; on a cluster it raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="refillwise-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` if set, else set it to ``fallback``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or \
        spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set(CHECKPOINT_CONF, fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared working folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
