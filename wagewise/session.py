"""Where jobs keep their written tables, checkpoints and models.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
When a session has none (a laptop, a unit test), a fresh local folder is made
and set as the checkpoint folder, so the same code runs unchanged.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a new local one if none is set."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get(_CONF_KEY, None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CONF_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="wagewise-")
        log.warning("%s is unset; using local folder %s", _CONF_KEY, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir itself, which later sessions find again.

    Spark's checkpoint folder is a new one below it in every session.
    """
    return (spark.conf.get(_CONF_KEY, None) or shared_dir(spark)).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), "wagewise", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
