"""Make this package importable on executors that do not have it installed."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tidemark.runtime.folders import create_scratch_folder

PACKAGE_DIR = Path(__file__).parent.parent

_shipped_contexts: WeakSet = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to current and future executors, once per SparkContext.

    Does nothing when running from an archive, which Spark has already distributed.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w") as archive:
            for source in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = create_scratch_folder(spark, "code")
        folder.write_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
        _shipped_contexts.add(spark.sparkContext)
