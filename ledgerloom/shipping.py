"""Distribute this package to executors so Python workers can import it without installing it."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerloom.sources.filesystem import Folder
from ledgerloom.sources.scratch import new_scratch_path

_ARCHIVE_NAME = "ledgerloom-workers.zip"
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors once per application. No-op if it was supplied via --py-files."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(_ARCHIVE_NAME))
    _shipped_contexts.add(spark.sparkContext)
