"""Lake table maintenance: compaction and version expiry. Neither changes row data, so no rows are replicated."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.errors import validate_row_count
from tidemark.functions.names import quoted
from tidemark.functions.times import utc_now
from tidemark.runtime.retry import retry_on_conflict
from tidemark.runtime.tuning import MAX_FILE_ROWS, TARGET_FILE_BYTES
from tidemark.sinks.lake import ROW_LOCATION_SQL, LakeTransaction, LakeTable
from tidemark.sinks.versions import (
    FILE,
    FOLDER,
    ROW,
    Operation,
    Part,
    Parts,
    Patch,
    Version,
    file_filter_sql,
)

# A file is small if it is below this fraction of both the target size and row limit. Compacted files are well above it.
SMALL_FILE_RATIO = 1 / 16

# Target this fraction of the row limit so that uneven partitions do not overflow into extra small files.
ROW_FILL_FACTOR = 0.8


def compact(
    draft: LakeTransaction,
    cluster_by: Sequence[str] = (),
    everything: bool = False,
    max_superseded_share: float = 0.0,
) -> Version:
    """Compact small files and files exceeding ``max_superseded_share``, or all files if ``everything`` is set.

    By default all superseded rows are removed, so readers need no anti-join. Clustering by an id that increases
    over time lets later merges skip the files containing old ids.
    """
    table, base = draft.table, draft.base
    target_size = TARGET_FILE_BYTES.of(table.spark)
    max_rows = MAX_FILE_ROWS.of(table.spark)
    deletes = table.places(base.superseded)
    files = (
        table.files(base)
        .join(deletes.groupBy(FILE).agg(F.count("*").alias("superseded")), FILE, "left")
        .fillna(0)
    )
    is_small = (F.col("size") < SMALL_FILE_RATIO * target_size) & (
        F.col("rows") < SMALL_FILE_RATIO * max_rows
    )
    is_stale = F.col("superseded") > max_superseded_share * F.col("rows")
    # Safe to collect: one row per file to rewrite is no more than Spark itself holds to plan the scan.
    to_rewrite = files.filter(is_small | is_stale | F.lit(everything)).collect()
    if len(to_rewrite) < (
        1 if everything or any(file.superseded for file in to_rewrite) else 2
    ):
        return base

    live_rows = sum(file.rows - file.superseded for file in to_rewrite)
    live_bytes = sum(
        file.size * (1 - file.superseded / file.rows) for file in to_rewrite
    )
    file_count = math.ceil(
        max(live_bytes / target_size, live_rows / (ROW_FILL_FACTOR * max_rows), 1)
    )
    input_df = table.read_parts(base.parts, base.schema).filter(
        file_filter_sql(file[FILE] for file in to_rewrite)
    )
    live_df = table.join_places(
        input_df.selectExpr("*", *ROW_LOCATION_SQL), base.superseded, "left_anti"
    )
    result = draft.write(
        _repartition_evenly(live_df, file_count, cluster_by).select(
            *map(quoted, base.schema.names)
        )
    )
    validate_row_count(f"the compacted files of {table.path}", result.rows, live_rows)

    retained = _exclude_files(base.parts, to_rewrite)
    superseded = ()
    if any(part.superseded for part in retained):
        superseded = draft.write(
            deletes.join(table.files(replace(base, parts=retained)), FILE, "left_semi")
        ).parts
    parts = (*retained, *result.parts)
    return draft.commit(
        replace(
            base,
            operation=Operation.COMPACT,
            parts=parts,
            superseded=superseded,
            patch=Patch(),
        )
    )


@dataclass
class CleanupResult:
    """Paths that no retained version references: either ``removed``, or ``left`` because other runs wrote them."""

    removed: list[str] = field(default_factory=list)
    left: list[str] = field(default_factory=list)


def expire_versions(
    table: LakeTable, keep_versions: int, abandoned_after: timedelta = timedelta(days=7)
) -> CleanupResult:
    """Expire all but the last ``keep_versions`` versions, and clean up unreferenced files and abandoned writes.

    Only data written through this table instance is deleted, which lets a long-running stream clean up after itself.
    Paths written by other runs are reported for the storage retention job. A folder that no version references counts
    as abandoned if it belongs to no open transaction on this instance and has not changed for ``abandoned_after``.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    expired_versions = retry_on_conflict(lambda: _publish_expiry(table, keep_versions))
    expired_folders = {
        part.folder for version in expired_versions for part in version.needed
    }

    # List folders before reading the history, so a folder committed in between is seen as referenced.
    modified_at = table.data.change_times()
    open_folders = set(table.open_folders)
    retired_files: dict[str, set[str]] = {}
    for part in (part for version in table.history() for part in version.needed):
        retired_files[part.folder] = retired_files.get(
            part.folder, set(part.retired)
        ).intersection(part.retired)

    result = CleanupResult()
    for name in sorted(modified_at.keys() - open_folders):
        folder = table.data.child(name)
        owned_folder = table.own_folders.get(name)
        paths = result.removed if owned_folder else result.left
        if name in retired_files:
            for file in sorted(
                retired_files[name] and retired_files[name].intersection(folder.names())
            ):
                paths.append(f"{folder.path}/{file}")
                if owned_folder:
                    owned_folder.remove_file(file)
        elif (
            name in expired_folders or modified_at[name] <= utc_now() - abandoned_after
        ):
            paths.append(folder.path)
            if owned_folder:
                table.own_folders.pop(name).remove()
    return result


def _publish_expiry(table: LakeTable, keep_versions: int) -> list[Version]:
    """Expire old versions and return them. Expiry is itself a commit, so a concurrent restore of one conflicts."""
    base, history = table.version(), table.history()
    version_numbers = [
        version.number for version in history if version.operation != Operation.EXPIRE
    ]
    if len(version_numbers) <= keep_versions:
        return []
    oldest_kept = version_numbers[-keep_versions]
    table.publish(
        base,
        replace(
            base, operation=Operation.EXPIRE, patch=Patch(), oldest_kept=oldest_kept
        ),
    )
    return [version for version in history if version.number < oldest_kept]


def _repartition_evenly(
    df: DataFrame, file_count: int, cluster_by: Sequence[str]
) -> DataFrame:
    """Repartition into evenly sized partitions. Row positions break ties to spread a hot key over several files."""
    if not cluster_by:
        return df.repartition(file_count, FILE, ROW)
    return df.repartitionByRange(
        file_count, *cluster_by, F.xxhash64(FILE, ROW)
    ).sortWithinPartitions(*cluster_by)


def _exclude_files(parts: Parts, files: Sequence[Row]) -> Parts:
    files_by_folder = defaultdict(list)
    for file in files:
        files_by_folder[file[FOLDER]].append(file)

    def retire_files(part: Part, excluded_files: list[Row]) -> Part:
        return part._replace(
            rows=part.rows - sum(file.rows for file in excluded_files),
            superseded=part.superseded
            - sum(file.superseded for file in excluded_files),
            retired=(*part.retired, *sorted(file[FILE] for file in excluded_files)),
        )

    return tuple(
        remaining
        for part in parts
        if (remaining := retire_files(part, files_by_folder[part.folder])).rows
    )
