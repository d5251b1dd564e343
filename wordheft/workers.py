"""Distribute this package so that a session's Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from wordheft.sources.filesystem import Location
from wordheft.sources.scratch import checkpoint_folder

_PACKAGE = Path(__file__).resolve().parent
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application.

    Does nothing if the package was loaded from an archive, as ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(_PACKAGE.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE.parent))
        zip_location = Location(
            spark, f"{checkpoint_folder(spark)}/{_PACKAGE.name}-source.zip"
        )
        zip_location.create_file(zip_buffer.getvalue())
        sc.addPyFile(zip_location.uri())
        _shipped_app_ids.add(sc.applicationId)
