"""Distribute this package to executors for steps that run Python code on them."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from rollbook.sources import files
from rollbook.sources.scratch import get_application_dir

_PACKAGE_DIR = Path(__file__).resolve().parent.parent

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors. If it was loaded from an archive, it already is."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    archive_path = f"{get_application_dir(spark)}/{_PACKAGE_DIR.name}-tasks.zip"
    files.create_file_atomically(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_app_ids.add(sc.applicationId)
