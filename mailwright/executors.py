"""Distribute this package so that Python workers on the executors can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from mailwright.sources import files
from mailwright.sources.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, once per SparkContext.

    Skipped if the package was imported from an archive, which the executors already have.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{new_scratch_folder(spark)}-code.zip"
    files.create(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)
