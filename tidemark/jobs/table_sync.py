"""Sync one table: extract it once, write to the lake, load the warehouse, and only then store the watermark.

Every step is idempotent. An interrupted run does not advance the watermark, so the next run
rereads the same rows and completes the sync.
"""

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from tidemark.errors import (
    DeleteRefused,
    LakeUnwritable,
    ColumnNameCollision,
    validate_row_count,
)
from tidemark.functions.times import max_timestamp, utc_now
from tidemark.jobs.full_sync import merge_full_extract
from tidemark.jobs.landing import LandedExtract, land_extract
from tidemark.jobs.read_plan import Action, plan_read
from tidemark.jobs.reports import Outcome, TableReport
from tidemark.jobs.targets import IS_RELOAD, Targets
from tidemark.runtime.retry import summarize_error, retry_on_conflict
from tidemark.sinks import lake_edits
from tidemark.sinks.lake import LakeTransaction
from tidemark.sinks.versions import Operation, Patch, Version
from tidemark.sources.base import Source
from tidemark.spec import Mode, TableSpec

log = logging.getLogger(__name__)

# Timestamps further in the future than this cannot be explained by time zones or clock skew.
CLOCK_TOLERANCE = timedelta(days=1)


class TableSync:
    """A single sync run for one table. ``report`` records its progress, even if the run raises.

    ``until`` defers rows with a later change timestamp to a later run, so a large backlog can be processed in chunks.
    """

    def __init__(
        self,
        source: Source,
        spec: TableSpec,
        targets: Targets,
        mode: Mode = Mode.INCREMENTAL,
        run_time: datetime | None = None,
        until: datetime | None = None,
    ):
        self._source = source
        self._spec = spec
        self._targets = targets
        self._table = targets.lake.table(spec.name)
        self._watermark = targets.lake.watermark(spec.name)
        self._mode = Mode(mode)
        self._is_reload = self._mode == Mode.HISTORICAL
        self._until = until
        self._audit = targets.audit(run_time)
        self.report = TableReport(spec.name)

    def run(self) -> TableReport:
        """Sync the table, retrying from stored state if a concurrent run commits first."""
        if self._spec.is_excluded:
            self.report.outcome = Outcome.EXCLUDED
            return self.report
        try:
            self.report.outcome = retry_on_conflict(self._sync)
        except Exception as error:
            self.report.outcome = self._failure(error)
            self.report.error_text = summarize_error(error)
            raise
        log.info("%s", self.report)
        return self.report

    def seed(self) -> None:
        """Initialize the targets, even from an empty extract, without updating the watermark."""
        with self._table.draft() as txn:
            if landed := self._extract(txn):
                self._write(txn, landed)

    def _sync(self) -> Outcome:
        report = self.report
        # Open the transaction before any read, so an extract can only commit on top of the version it started from.
        with self._table.draft() as txn:
            report.old_watermark = report.new_watermark = self._watermark.read()
            landed = self._extract(txn)
            if report.rows_read == 0:
                self._handle_empty(txn, landed)
                return Outcome.EMPTY
            version = self._write(txn, landed)
        if landed.watermark:
            self._store_watermark(txn.base, version, landed.watermark)
        report.has_row_key = bool(self._spec.key_column)
        return Outcome.LOADED

    def _extract(self, txn: LakeTransaction) -> LandedExtract | None:
        self.report.rows_read = None
        landed = self._targets.retry.call(
            f"reading {self._spec.name}", lambda: self._read(txn)
        )
        self.report.rows_read = landed.rows_read if landed else 0
        return landed

    def _read(self, txn: LakeTransaction) -> LandedExtract | None:
        spec, report = self._spec, self.report
        report.read_attempts += 1
        table = self._source.open(spec)
        column_types = table.column_types if table else None
        plan = plan_read(
            spec, self._mode, column_types, txn.base is not None, report.old_watermark
        )
        report.action = plan.action
        if table is None:
            return None
        return land_extract(
            table.scan(replace(plan.selection, until=self._until)),
            spec,
            column_types,
            self._audit,
            txn.write,
        )

    def _write(self, txn: LakeTransaction, landed: LandedExtract) -> Version:
        spec = self._spec
        if self.report.action == Action.UPSERT:
            if not spec.business_keys and not spec.is_feed:
                log.warning(
                    "%s has no business keys, so a changed row stays beside its new version",
                    spec.name,
                )
            version = lake_edits.upsert(txn, landed.written.read(), spec.merge_rule)
        elif self.report.action == Action.MIRROR:
            version, self.report.churn = merge_full_extract(txn, landed, spec)
        else:
            validate_row_count(
                f"the lake copy of {spec.name}", landed.written.rows, landed.rows_read
            )
            version = txn.publish(
                Operation.LOAD, landed.written, **{IS_RELOAD: self._is_reload}
            )
        self._pass_on(version)
        return version

    def _handle_empty(self, txn: LakeTransaction, landed: LandedExtract | None) -> None:
        """Handle an empty extract. It is usually accidental, so truncating the table requires ``allow_empty``."""
        spec, version = self._spec, txn.base
        log.warning("the extract of %s is empty", spec.name)
        if version is None:
            return
        if self.report.action != Action.UPSERT and spec.allow_empty:
            schema = landed.written.schema if landed else version.schema
            version = txn.commit(
                Version(
                    Operation.MIRROR, schema, properties={IS_RELOAD: self._is_reload}
                )
            )
        elif self.report.action == Action.MIRROR and self._mode == Mode.SNAPSHOT:
            raise DeleteRefused(
                f"{spec.name}: the extract is empty, and allow_empty is not set"
            )
        self._pass_on(version)

    def _pass_on(self, version: Version) -> None:
        self.report.lake_version, self.report.lake_rows = version.number, version.rows
        self.report.warehouse = self._targets.update_warehouse(self._spec)

    def _store_watermark(
        self, base: Version | None, version: Version, watermark: datetime
    ) -> None:
        # The overlap window may return only older rows. Only a full read may move the watermark backwards.
        if self.report.action == Action.UPSERT:
            watermark = max_timestamp(watermark, self.report.old_watermark)
        if watermark > utc_now() + CLOCK_TOLERANCE:
            log.warning(
                "%s has a stamp in the future; incremental runs will skip all up to %s",
                self._spec.name,
                watermark,
            )
        if watermark == self.report.old_watermark and version == base:
            return
        if version == base:
            # Watermarks are stored per version, so updating one without any row changes requires an empty commit.
            version = self._table.publish(
                base, replace(base, operation=Operation.UPSERT, patch=Patch())
            )
            self.report.lake_version = version.number
        self._watermark.store(version.number, watermark)
        self.report.new_watermark = watermark

    def _failure(self, error: Exception) -> Outcome:
        if isinstance(error, ColumnNameCollision):
            return Outcome.NAME_CLASH
        if isinstance(error, DeleteRefused):
            return Outcome.REFUSED
        if self.report.rows_read is None and not isinstance(error, LakeUnwritable):
            return Outcome.READ_FAILED
        return Outcome.WRITE_FAILED


def sync_table(
    source: Source,
    spec: TableSpec,
    targets: Targets,
    mode: Mode = Mode.INCREMENTAL,
    run_time: datetime | None = None,
    until: datetime | None = None,
) -> TableReport:
    """Sync one table. Any failure propagates to the caller and leaves the watermark unchanged."""
    return TableSync(source, spec, targets, mode, run_time, until).run()
