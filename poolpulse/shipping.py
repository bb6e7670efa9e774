"""Distribute this package to the executors for jobs whose tasks run its NumPy code."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from poolpulse.scratch import create_scratch_folder
from poolpulse.sources.files import create_file

_SHIPPING_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make poolpulse importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parent
    with _SHIPPING_LOCK:
        # If the package is not a directory, the executors already have it as a --py-files archive.
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}.zip"
        create_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
