"""Migrate tables from a legacy job so that the first incremental run resumes from that job's watermark."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime

from tidemark.jobs.landing import prepare_source_rows
from tidemark.jobs.run import discover
from tidemark.jobs.table_sync import TableSync
from tidemark.jobs.targets import Targets
from tidemark.runtime.threads import parallel_map
from tidemark.sinks.versions import Operation, Version
from tidemark.sources.base import Selection, Source
from tidemark.spec import Mode, TableSpec

log = logging.getLogger(__name__)


def adopt_table(
    source: Source,
    spec: TableSpec,
    targets: Targets,
    watermark: datetime | None,
    run_time: datetime | None = None,
) -> None:
    """Seed a table with the source rows up to the legacy job's watermark, then store that watermark.

    Without a watermark no rows are known to be loaded, so the table starts empty and the next run does a full sync.
    Tables that have already been synced or migrated are skipped.
    """
    lake_table = targets.lake.table(spec.name)
    watermark_store = targets.lake.watermark(spec.name)
    if spec.is_excluded or watermark_store.read() or lake_table.exists():
        return
    if watermark:
        # Tables without keys are read in full on every run, so they need no seeding.
        if spec.keys:
            # Skip an existing warehouse table: the first run has all current rows and will merge into it.
            seed_targets = (
                replace(targets, warehouse=None)
                if targets.warehouse_table_exists(spec)
                else targets
            )
            TableSync(
                source, spec, seed_targets, Mode.SNAPSHOT, run_time, until=watermark
            ).seed()
        watermark_store.store(0, watermark)
    elif spec.keys and (source_table := source.open(replace(spec, slices=1))):
        prepared_df = prepare_source_rows(
            source_table.scan(Selection()).rows,
            spec,
            source_table.column_types,
            targets.audit(),
        )
        lake_table.publish(
            None, Version(Operation.LOAD, prepared_df.schema.toNullable())
        )


def adopt_all(
    source: Source,
    specs: Iterable[TableSpec],
    targets: Targets,
    watermarks: Mapping[str, datetime],
    run_time: datetime | None = None,
) -> list[str]:
    """Migrate each source table at its watermark and return the names of the tables that failed.

    No watermark is stored for a failed table, so the next run loads it in full.
    """

    def try_adopt(spec: TableSpec) -> bool:
        try:
            adopt_table(source, spec, targets, watermarks.get(spec.name), run_time)
        except Exception:
            log.exception("%s could not be taken over", spec.name)
            return False
        return True

    discovered_specs = discover(source, specs, targets)
    results = parallel_map(targets.lake.spark, try_adopt, discovered_specs)
    return [
        spec.name for spec, succeeded in zip(discovered_specs, results) if not succeeded
    ]
