"""Small binary files that every executor can open, also one that joins later."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from typing import BinaryIO

from pyspark.sql import SparkSession


def share_file(spark: SparkSession, write: Callable[[BinaryIO], None], suffix: str = "") -> str:
    """Write a file and let Spark copy it to each executor. Returns the name that
    ``SparkFiles.get`` takes there."""
    handle, path = tempfile.mkstemp(prefix="shared-", suffix=suffix)
    with os.fdopen(handle, "wb") as file:
        write(file)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
