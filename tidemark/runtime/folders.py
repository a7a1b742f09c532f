"""Directory utilities for any file system accessible to the Spark session (HDFS, ADLS, a shared mount)."""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def encode_folder_name(name: str) -> str:
    """Convert a table name to a valid folder name, percent-encoding only path-unsafe characters."""
    if name in ("", ".", ".."):
        return f"%{name}"
    return re.sub(r"[%/:]", lambda match: f"%{ord(match[0]):X}", name)


class _HadoopFileSystem:
    """The Hadoop file system for a path, configured with the session's settings and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.files = self.path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It may not exist yet."""

    def __init__(
        self, spark: SparkSession, path: str, hadoop_fs: _HadoopFileSystem | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = hadoop_fs or _HadoopFileSystem(spark, self.path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any session."""
        return self._hadoop.files.makeQualified(self._hadoop.path(self.path)).toString()

    def child(self, name: str) -> Folder:
        """Return a direct subfolder, rejecting names that would resolve to any other location."""
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} cannot be the name of a folder")
        return Folder(self.spark, f"{self.path}/{name}", self._hadoop)

    def unique_child(self, prefix: str) -> Folder:
        return self.child(f"{prefix}-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        return self._hadoop.files.exists(self._hadoop.path(self.path))

    def create(self) -> None:
        if not self._hadoop.files.mkdirs(self._hadoop.path(self.path)):
            raise OSError(f"cannot create {self.path}")

    def rename_to(self, destination: Folder) -> bool:
        return self._hadoop.files.rename(
            self._hadoop.path(self.path), self._hadoop.path(destination.path)
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last matching name in sort order without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def change_times(self) -> dict[str, datetime]:
        """Return each entry's modification time in UTC."""
        return {
            entry.getPath().getName(): datetime(1970, 1, 1)
            + timedelta(milliseconds=entry.getModificationTime())
            for entry in self._entries("*")
        }

    def read_text(self, name: str) -> str:
        stream = self._hadoop.files.open(self._hadoop.path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._hadoop.files.create(
            self._hadoop.path(f"{self.path}/{name}"), False
        )
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _entries(self, pattern: str):
        return (
            self._hadoop.files.globStatus(
                self._hadoop.path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )


class OwnedFolder(Folder):
    """A uniquely named folder created by this instance. Only owned folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent.unique_child(prefix).path, parent._hadoop)
        self.create()

    def remove(self) -> None:
        path = self._hadoop.path(self.path)
        self._hadoop.files.delete(path, True)
        self._hadoop.files.cancelDeleteOnExit(path)

    def remove_file(self, name: str) -> None:
        self._hadoop.files.delete(self._hadoop.path(self.child(name).path), False)

    def remove_at_exit(self) -> None:
        self._hadoop.files.deleteOnExit(self._hadoop.path(self.path))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return (
        re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")) is not None
    )


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """A fresh folder under the one that the cluster names in ``spark.checkpoint.dir``, for as long as the JVM runs."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    folder = OwnedFolder(Folder(spark, shared_dir), f"tidemark-{label}")
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.parquet(folder.path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder.path))
