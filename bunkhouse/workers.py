"""Makes this library importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from bunkhouse.storage import files
from bunkhouse.storage.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, unless it was already supplied via ``--py-files``."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/{_PACKAGE_DIR.name}-{files.unique_name()}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
