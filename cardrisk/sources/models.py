"""Versioned storage of the fitted fraud model (encoder and classifier together).

Each save writes a new version folder and only then a commit marker. Loading picks the
newest committed version, so a run that fails half-way never replaces the model that
scoring uses, and readers never see a partly written model. Paths go through Hadoop's
FileSystem API, so the store works on any file system the cluster mounts.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


class HadoopFiles:
    """Minimal file operations on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """The path with its file system and without any dependence on the working folder
        for paths that name one."""
        return self._fs(path).makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def touch(self, path: str) -> None:
        self._fs(path).create(self._path(path), True).close()

    def create_new(self, path: str) -> bool:
        """Create an empty file; False if it exists. Of several writers one succeeds."""
        if self.exists(path):
            return False
        try:
            self._fs(path).create(self._path(path), False).close()
        except Py4JJavaError:
            if not self.exists(path):
                raise
            return False
        return True

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [s.getPath().getName() for s in self._fs(folder).listStatus(self._path(folder))]


class ModelNotFoundError(FileNotFoundError):
    """There is no committed model where scoring looks for one."""


class ModelStore:
    """Committed model versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    def _commits(self) -> str:
        return f"{self.root}/commits"

    def latest_version(self) -> str | None:
        names = sorted(n for n in self.files.list_names(self._commits()) if not n.startswith("."))
        return names[-1] if names else None

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def save(self, model: PipelineModel) -> str:
        """Write ``model`` as a new version and commit it; return the version name."""
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        model.write().save(self.version_path(version))
        self.files.touch(f"{self._commits()}/{version}")
        return version

    def replace(self, model: PipelineModel, measured_against: str) -> str | None:
        """Save ``model`` as the successor of the version it was compared with.

        Returns None and leaves the store as it is if another version serves by now, also
        when two runs compare with the same version at once: one of them succeeds it.
        """
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        model.write().save(self.version_path(version))
        if self.latest_version() != measured_against:
            return None
        if not self.files.create_new(f"{self.root}/succeeded/{measured_against}"):
            return None
        self.files.touch(f"{self._commits()}/{version}")
        return version

    def load(self) -> PipelineModel:
        version = self.latest_version()
        if version is None:
            raise ModelNotFoundError(f"no model has been saved below {self.root}; run a training job first")
        return PipelineModel.load(self.version_path(version))
