"""Session settings and the shared work folder.

Jobs that write stages, checkpoints or model files put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so the files
survive the loss of any executor. A local session with no such folder gets
a fresh temporary one; a cluster session without it is an error, because a
machine-local folder is not visible to other nodes.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: dict[str, str] = {}

# Settings the library relies on: adaptive execution re-plans joins and
# shuffle sizes at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sirenflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset on a local session, a new temporary folder is
    created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="sirenflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts its lineage and tells Spark the table's size, so later joins are planned by bytes.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, for sessions where it isn't installed on them."""
    if _SHIPPED.get("session") == spark.sparkContext.applicationId:
        return
    package = Path(__file__).parent
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="sirenflow-package-"), package.name), "zip",
                                  package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED["session"] = spark.sparkContext.applicationId


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
