"""Distribute this library to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from paygrain.operators.staging import new_scratch_path
from paygrain.sources import files

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and register it with `addPyFile` so that the session's Python workers can import it."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # If the package is not a directory, it was imported from an archive that spark-submit already distributes.
    if spark.sparkContext.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_app_ids.add(spark.sparkContext.applicationId)
