"""Intermediate tables of the text operators, and the modules their tasks need."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import wxarchive
from wxarchive.session import materialise as stored

__all__ = ["ship_library", "stored"]


def ship_library(spark: SparkSession) -> None:
    """Send this package's modules to the session's Python workers, once, so that executors need no installation."""
    context = spark.sparkContext
    if getattr(context, "_wxarchive_shipped", False):
        return
    package = Path(wxarchive.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/wxarchive", "zip", package.parent, package.name)
    context.addPyFile(archive)
    context._wxarchive_shipped = True
