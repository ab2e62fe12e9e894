"""Where jobs keep their durable intermediate output.

Models, stream checkpoints, versioned tables and lineage cuts all live below the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh temporary folder of its own; a cluster session without it is
an error, because a machine-local folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "cardrisk"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions if missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardrisk-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder for one job's durable output."""
    return "/".join([shared_dir(spark), _PACKAGE_FOLDER, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder below the shared folder (one per run)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and restart its lineage there.

    Used before iterative or many-times-reused stages so that a lost executor recomputes
    from the checkpoint and not from the raw inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Jobs that run Python functions on executors (grouped-state and Arrow UDFs) need
    the package there. A zip of the package is added with ``addPyFile`` once per
    application; Spark copies it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cardrisk-pyfiles-"), "cardrisk.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
