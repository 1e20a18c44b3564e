"""Spark session settings and the shared work folder.

Jobs that must cut lineage or persist an intermediate table write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage set by the cluster; the library never invents a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "sourdough",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Session with the settings the jobs are written for (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class WorkFolderMissing(RuntimeError):
    """No shared folder is configured for intermediate tables."""


_local_folders: dict[str, str] = {}


def work_folder(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; also enables ``checkpoint()``.

    A session running in local mode without the setting gets one fresh scratch
    folder for its lifetime; on a cluster the setting is required, because a
    machine-local folder is not visible to the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        context = spark.sparkContext
        if not context.master.startswith("local"):
            raise WorkFolderMissing("set spark.checkpoint.dir to a shared folder for intermediate tables")
        key = context.applicationId
        if key not in _local_folders:
            _local_folders[key] = tempfile.mkdtemp(prefix="run-")
        folder = _local_folders[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{work_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
