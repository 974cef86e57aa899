"""Distribute this package to Python workers, which do not share a filesystem with the driver."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from gridflow.sources.files import write_bytes
from gridflow.workspace import new_output_path

_shipped_to: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it to the SparkContext, so workers can import it even if it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    if sc in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = f"{new_output_path(spark, 'package')}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_to.add(sc)
