"""Distribute this package to executors so their Python workers can import it."""

import functools
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from clickloom.sources.scratch import create_temp_dir

_SHIPPED_APP_IDS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED_APP_IDS:
        temp_dir = create_temp_dir(spark, "modules")
        archive_name = f"{temp_dir.name}.zip"
        temp_dir.create_bytes(archive_name, _build_package_archive())
        sc.addPyFile(f"{temp_dir.qualified()}/{archive_name}")
        _SHIPPED_APP_IDS.add(sc.applicationId)


@functools.cache
def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was itself imported from an archive.
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
