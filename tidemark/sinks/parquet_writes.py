"""Write Parquet files to a new folder, distinguishing storage failures from source failures."""

import re
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import LakeUnwritable
from tidemark.runtime.folders import Folder, OwnedFolder, escape_glob
from tidemark.runtime.retry import summarize_error
from tidemark.runtime.tuning import MAX_FILE_ROWS
from tidemark.sinks.versions import Part, Parts

# Matches stack frames that appear only while a file is being opened, written or committed.
WRITER_FRAME = re.compile(
    r"\bat \S+(?:ParquetOutputWriter\.(?:<init>|write)|CommitProtocol\.(?:setup|commit)\w+)\("
)


class WriteResult:
    """Rows staged under a table's folder but not yet committed."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema.toNullable()

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            escape_glob(self.folder.path)
        )

    @cached_property
    def rows(self) -> int:
        """The row count, read back from the files without scanning any columns."""
        return self.read().count()

    @property
    def parts(self) -> Parts:
        return (
            (Part(self.folder.name, self.rows, len(self.schema)),) if self.rows else ()
        )


def create_write_folder(parent: Folder) -> OwnedFolder:
    try:
        return OwnedFolder(parent, "write")
    except (OSError, Py4JJavaError) as error:
        raise LakeUnwritable(f"cannot write under {parent.path}") from error


def write_rows(df: DataFrame, folder: Folder) -> WriteResult:
    """Write a DataFrame as Parquet. Raise ``LakeUnwritable`` on a write failure and re-raise source errors.

    A single Spark job both reads and writes. An error counts as a write failure if it came from the Parquet writer,
    or if writing a test row that does not depend on the source also fails.
    """
    try:
        _write_files(df, folder)
    except Exception as error:
        if WRITER_FRAME.search(str(error)) or not _can_write_row(folder, df.schema):
            raise LakeUnwritable(
                f"cannot write {folder.path}: {summarize_error(error)}"
            ) from error
        raise
    return WriteResult(folder, df.schema)


def _write_files(df: DataFrame, folder: Folder) -> None:
    options = {
        "maxRecordsPerFile": MAX_FILE_ROWS.of(folder.spark),
        # Skip the _SUCCESS marker, since the version metadata already records which files are complete.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    df.write.mode("append").options(**options).parquet(folder.path)


def _can_write_row(folder: Folder, schema: StructType) -> bool:
    null_df = folder.spark.range(1).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
    try:
        _write_files(null_df, folder.child("trial"))
    except Exception:
        return False
    return True
