"""Resumable month-by-month backfill for tables too large to load reliably in a single batch."""

import json
import logging
from dataclasses import asdict, dataclass, field
from datetime import MAXYEAR, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import ConcurrentUpdate, SchemaMismatch, validate_row_count
from tidemark.functions.times import (
    Period,
    parse_time,
    format_timestamp,
    utc_now,
    to_ntz_sql,
)
from tidemark.jobs.landing import (
    compute_safe_watermark,
    land_extract,
    max_change_timestamp_sql,
)
from tidemark.jobs.targets import IS_RELOAD, Targets
from tidemark.sinks.journal import Journal
from tidemark.sinks.versions import Operation, Parts, Version, parts_from_json
from tidemark.sources.base import (
    Selection,
    Source,
    SourceTable,
    resolve_change_column,
    open_table,
)
from tidemark.spec import TableSpec

log = logging.getLogger(__name__)

UNKNOWN_MONTH = "unknown"


@dataclass
class BackfillProgress:
    """Checkpoint state of a backfill.

    Attributes:
        run_time: Audit timestamp shared by all chunks, regardless of which attempt loads them.
        watermark: Maximum source change timestamp before the first chunk was read. Rows changed during the
            backfill get a later timestamp, so the first incremental run picks them up.
        chunks: All chunks in load order.
        attempt_no: Number of attempts started.
        loaded_in: Maps each completed chunk to the attempt that loaded it.
        parts: Data parts written for the completed chunks.
        schema: Schema of the completed chunks, in Spark's JSON format.
        version_no: Published lake version, set once the backfill completes.
    """

    run_time: str
    watermark: str | None
    chunks: list[str]
    attempt_no: int = 0
    loaded_in: dict[str, int] = field(default_factory=dict)
    parts: Parts = ()
    schema: dict | None = None
    version_no: int | None = None


def month_chunk_expr(df: DataFrame, column: str) -> Column:
    """Return each row's chunk label: ``YYYY-MM``, or ``unknown`` (which sorts last) for a null timestamp."""
    date_sql = f"CAST({to_ntz_sql(df.schema[column])} AS DATE)"
    return F.expr(f"coalesce(left(CAST({date_sql} AS STRING), 7), '{UNKNOWN_MONTH}')")


def get_chunk_period(chunk: str, column: str) -> Period:
    """Convert a chunk label to a ``Period`` for filtering the source."""
    if chunk == UNKNOWN_MONTH:
        return Period(column)
    start = datetime.fromisoformat(f"{chunk}-01")
    end_year = start.year + start.month // 12
    end_month = start.month % 12 + 1
    return Period(
        column, start, datetime(end_year, end_month, 1) if end_year <= MAXYEAR else None
    )


class MonthlyBackfill:
    """Load a table in monthly chunks based on an immutable column, such as a creation timestamp.

    Completed chunks are checkpointed in the lake's state under ``name``; a rerun with the same name skips them.
    Readers see the previous version until all chunks are loaded and published as a single version.
    """

    def __init__(
        self,
        source: Source,
        spec: TableSpec,
        targets: Targets,
        month_column: str,
        name: str = "initial",
    ):
        self._source = source
        self._spec = spec
        self._targets = targets
        self._month_column = month_column
        self._table = targets.lake.table(spec.name)
        self._journal = Journal(
            targets.lake.state(spec.name).child("backfill").child(name), "progress.json"
        )
        self._record_no = 0

    def progress(self) -> BackfillProgress | None:
        """Load the latest checkpoint, or return None before the first attempt."""
        self._record_no = self._journal.last_number() or 0
        if not self._record_no:
            return None
        checkpoint = json.loads(self._journal.read(self._record_no))
        return BackfillProgress(
            **checkpoint | {"parts": parts_from_json(checkpoint["parts"])}
        )

    def record(self, progress: BackfillProgress) -> None:
        """Write a checkpoint. If two attempts run concurrently, the second writer raises ``ConcurrentUpdate``."""
        if not self._journal.claim(self._record_no + 1, json.dumps(asdict(progress))):
            raise ConcurrentUpdate(f"another attempt is backfilling {self._spec.name}")
        self._record_no += 1

    def run(self, run_time: datetime | None = None) -> Version | None:
        """Load the remaining chunks and publish the table. This is a no-op if the source is empty."""
        progress = self.progress()
        if progress and progress.version_no:
            return self._table.version(progress.version_no)
        source_table = open_table(self._source, self._spec)
        progress = progress or self._plan(source_table, run_time or utc_now())
        if not progress.chunks:
            log.warning("the extract of %s is empty", self._spec.name)
            return None
        progress.attempt_no += 1
        self.record(progress)
        for chunk in progress.chunks:
            if chunk not in progress.loaded_in:
                self._load(source_table, chunk, progress)
                self.record(progress)
        return self._publish(progress)

    def _plan(self, source_table: SourceTable, run_time: datetime) -> BackfillProgress:
        """Compute the chunks and the watermark in a single pass over two columns."""
        scan = source_table.scan(
            Selection(resolve_change_column(source_table.column_types, self._spec))
        )
        max_ts_expr = F.expr(max_change_timestamp_sql(scan.rows, self._spec))
        max_ts_by_month = dict(
            scan.rows.groupBy(month_chunk_expr(scan.rows, self._month_column))
            .agg(max_ts_expr)
            .collect()
        )
        watermark = compute_safe_watermark(
            scan, max(filter(None, max_ts_by_month.values()), default=None)
        )
        return BackfillProgress(
            format_timestamp(run_time),
            format_timestamp(watermark) if watermark else None,
            sorted(max_ts_by_month),
        )

    def _load(
        self, source_table: SourceTable, chunk: str, progress: BackfillProgress
    ) -> None:
        spec = self._spec
        selection = Selection(
            resolve_change_column(source_table.column_types, spec),
            period=get_chunk_period(chunk, self._month_column),
        )
        audit = self._targets.audit(parse_time(progress.run_time))
        landed = self._targets.retry.call(
            f"reading {spec.name} for {chunk}",
            lambda: land_extract(
                source_table.scan(selection),
                spec,
                source_table.column_types,
                audit,
                self._table.write,
            ),
        )
        validate_row_count(
            f"chunk {chunk} of {spec.name}", landed.written.rows, landed.rows_read
        )
        schema = landed.written.schema.jsonValue()
        if progress.schema not in (None, schema):
            raise SchemaMismatch(
                f"the columns of {spec.name} changed between chunks; backfill it under a new name"
            )
        progress.schema = schema
        progress.parts += landed.written.parts
        progress.loaded_in[chunk] = progress.attempt_no

    def _publish(self, progress: BackfillProgress) -> Version:
        schema = StructType.fromJson(progress.schema)
        pending_version = Version(
            Operation.LOAD, schema, progress.parts, properties={IS_RELOAD: True}
        )
        actual_count = self._table.read_parts(pending_version.parts, schema).count()
        validate_row_count(
            f"the chunks of {self._spec.name}", actual_count, pending_version.rows
        )
        version = self._table.publish(self._table.current(), pending_version)
        self._targets.update_warehouse(self._spec)
        self._targets.lake.watermark(self._spec.name).store(
            version.number, parse_time(progress.watermark)
        )
        progress.version_no = version.number
        self.record(progress)
        return version
