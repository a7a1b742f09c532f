"""Preview a sync and detect source schema drift without reading any source rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tidemark.jobs.read_plan import plan_read
from tidemark.jobs.run import discover
from tidemark.jobs.targets import Targets
from tidemark.runtime.frames import create_small_frame
from tidemark.runtime.threads import parallel_map
from tidemark.sources.base import Source
from tidemark.sources.catalog import schema_drift
from tidemark.spec import Mode, TableSpec

PREVIEW_SCHEMA = "table_name string, action string, read_since timestamp_ntz, keys string, target_table string"
COLUMNS_SCHEMA = (
    "table_name string, column_name string, ordinal_position int, data_type string"
)


def preview_all(
    source: Source,
    specs: Iterable[TableSpec],
    targets: Targets,
    mode: Mode = Mode.INCREMENTAL,
) -> DataFrame:
    """Return the plan that ``sync_all`` would run for each non-excluded table."""
    lake, previews = targets.lake, []
    for spec, column_types in _get_column_types(source, specs, targets):
        plan = plan_read(
            spec,
            mode,
            column_types,
            lake.table(spec.name).exists(),
            lake.watermark(spec.name).read(),
        )
        target = spec.target_table if targets.has_warehouse_table(spec) else None
        previews.append(
            (spec.name, plan.action, plan.selection.since, ",".join(spec.keys), target)
        )
    return create_small_frame(lake.spark, previews, PREVIEW_SCHEMA)


def detect_schema_drift(
    source: Source, specs: Iterable[TableSpec], targets: Targets, accept: bool = False
) -> DataFrame:
    """Return the ``schema_drift`` of non-excluded tables relative to their last accepted schemas.

    The first call has no baseline, so it accepts the current schemas.
    """
    column_rows = [
        (spec.name, name, position, data_type)
        for spec, column_types in _get_column_types(source, specs, targets)
        for position, (name, data_type) in enumerate((column_types or {}).items(), 1)
    ]
    current_df = create_small_frame(targets.lake.spark, column_rows, COLUMNS_SCHEMA)
    baseline_table = targets.lake.accepted_columns()
    baseline_df = baseline_table.read() if baseline_table.exists() else current_df
    if accept or baseline_df is current_df:
        baseline_table.overwrite(current_df)
    return schema_drift(baseline_df, current_df, ("table_name", "column_name"))


def _get_column_types(
    source: Source, specs: Iterable[TableSpec], targets: Targets
) -> list[tuple[TableSpec, Mapping[str, str] | None]]:
    """Pair each non-excluded table's spec with its column types, or with None if there is nothing to read."""
    included_specs = [
        spec for spec in discover(source, specs, targets) if not spec.is_excluded
    ]
    tables = parallel_map(targets.lake.spark, source.open, included_specs)
    return [
        (spec, table.column_types if table else None)
        for spec, table in zip(included_specs, tables)
    ]
