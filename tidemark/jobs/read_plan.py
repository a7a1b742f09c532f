"""Plan which rows a run reads from a table and how it writes them."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from tidemark.sources.base import Selection, resolve_change_column
from tidemark.spec import Mode, TableSpec


class Action(StrEnum):
    """The write strategy for a table's extract."""

    OVERWRITE = "overwrite"
    """Replace the table with a full extract, including duplicates."""

    MIRROR = "mirror"
    """Merge a full extract by key, keeping one row per key and deleting keys missing from the source."""

    UPSERT = "upsert"
    """Merge the rows changed since the watermark by key, without deleting any."""


@dataclass(frozen=True)
class ReadPlan:
    action: Action
    selection: Selection


def plan_read(
    spec: TableSpec,
    mode: Mode,
    columns: Iterable[str] | None,
    table_exists: bool,
    watermark: datetime | None,
) -> ReadPlan:
    """Build the read plan for a source table from its raw ``columns`` (None if there is nothing to read).

    Deletes are only safe after a full read. An incremental read from the watermark requires a lake table
    that already holds the earlier rows.
    """
    change_column = None if columns is None else resolve_change_column(columns, spec)
    if (
        spec.keys
        and mode == Mode.INCREMENTAL
        and table_exists
        and change_column
        and watermark
    ):
        since = watermark - min(spec.overlap, watermark - datetime.min)
        return ReadPlan(Action.UPSERT, Selection(change_column, since))
    if spec.is_feed:
        action = Action.UPSERT
    elif spec.keys and (
        mode == Mode.SNAPSHOT or (mode == Mode.INCREMENTAL and table_exists)
    ):
        action = Action.MIRROR
    else:
        action = Action.OVERWRITE
    return ReadPlan(
        action, Selection(change_column, proves_absence=action == Action.MIRROR)
    )
