"""A minimal source table for job tests. Rows are given as (id, status, day of last update)."""

from tests.helpers import row_multiset, day_of_2024, create_df
from tidemark import FrameSource, TableSpec, Targets

SCHEMA = "id int, status string, etl_last_update_date timestamp_ntz"
SPEC = TableSpec("leads", "lead_key", "stg_leads", business_keys=("id",))


def make_leads_source(
    *rows: tuple[int | None, str | None, float | None]
) -> FrameSource:
    return FrameSource(
        {
            SPEC.name: create_df(
                SCHEMA,
                *((key, status, day and day_of_2024(day)) for key, status, day in rows)
            )
        }
    )


def stored(targets: Targets, column: str = "status") -> dict:
    """Return a column's values by id, asserting that ids are unique and the warehouse, if any, matches the lake."""
    lake_df = targets.lake.table(SPEC.name).read()
    if targets.warehouse:
        assert row_multiset(
            targets.warehouse.read(SPEC.target_table), *lake_df.columns
        ) == row_multiset(lake_df)
    pairs = lake_df.select("id", column).collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def watermark(targets: Targets):
    return targets.lake.watermark(SPEC.name).read()
