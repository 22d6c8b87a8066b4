"""Make this package importable by Python tasks on executors where it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tastemesh.storage import files
from tastemesh.storage.scratch import new_persistent_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors via shared storage, once per application."""
    package_dir = Path(__file__).parent
    with _lock:
        # A package imported from an archive was submitted with --py-files, so the executors already have it.
        if spark.sparkContext not in _shipped_contexts and package_dir.is_dir():
            staging_dir = files.ManagedFolder(spark, new_persistent_path(spark, "code"))
            staging_dir.remove_at_exit()
            archive_path = f"{staging_dir.path}/{package_dir.name}-modules.zip"
            files.write_bytes(spark, archive_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(archive_path)
            _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
