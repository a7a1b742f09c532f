"""Sync exceptions and validation helpers."""


class SyncError(Exception):
    """Base class for non-retryable sync errors."""


class ColumnNameCollision(SyncError):
    """Two columns of a table have the same name after sanitization."""


class MissingChangeColumn(SyncError):
    """The table lacks the change column required for a bounded read."""


class SchemaMismatch(SyncError):
    """The schema has changed, e.g. a batch is missing a column of its merge target or has a different type for it."""


class NullKeys(SyncError):
    """A batch contains rows with null keys, which later merges could never match."""


class DeleteRefused(SyncError):
    """A full sync or sweep would exceed the replica's delete threshold."""


class NoSuchTable(SyncError):
    """A required table or table version does not exist."""


class VersionExpired(NoSuchTable):
    """The requested version has expired and its files may have been deleted."""


class LakeUnwritable(SyncError):
    """A lake table's location is not writable."""


class ConcurrentUpdate(SyncError):
    """Another writer published a version of the table first."""


class OutOfOrderSnapshot(SyncError):
    """Rows arrived late for a snapshot that was already considered complete."""


class NoTablesDiscovered(SyncError):
    """No source tables were found, which suggests a wrong schema or missing permissions."""


class RunFailed(SyncError):
    """At least one table in a run failed."""


class ReplicaMismatch(SyncError):
    """A replica does not match its source table."""


class BadSettings(SyncError, ValueError):
    """The settings are unreadable, contain unknown entries, or are incompatible with the source."""


class CountMismatch(Exception):
    """Rows were lost or duplicated during a transfer. A retry may succeed."""


def validate_row_count(location: str, actual: int, expected: int) -> None:
    """Raise ``CountMismatch`` unless ``location`` has the expected row count."""
    if actual != expected:
        raise CountMismatch(
            f"{location} holds {actual} rows where {expected} were expected"
        )


def validate_delete_ratio(
    table: str, delete_count: int, total_count: int, max_ratio: float
) -> None:
    """Raise ``DeleteRefused`` if the fraction of rows to delete exceeds ``max_ratio``."""
    if delete_count > max_ratio * total_count:
        raise DeleteRefused(
            f"{table}: deleting {delete_count} of {total_count} rows would exceed the limit of {max_ratio:.0%}"
        )
