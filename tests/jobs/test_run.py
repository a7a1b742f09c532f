from dataclasses import replace

import pytest

from tests.helpers import day_of_2024, create_df
from tests.jobs.leads import SPEC, make_leads_source
from tidemark import Action, Mode, TableSpec
from tidemark.jobs.read_plan import plan_read
from tidemark.spec import specs_from_config

COLUMNS_WITH_TIMESTAMP = ["id", "ETL_LAST_UPDATE_DATE"]


@pytest.mark.parametrize(
    "spec, mode, columns, table_exists, watermark, action, since",
    [
        (
            SPEC,
            Mode.INCREMENTAL,
            COLUMNS_WITH_TIMESTAMP,
            True,
            day_of_2024(4),
            Action.UPSERT,
            day_of_2024(4),
        ),
        (
            SPEC,
            Mode.INCREMENTAL,
            COLUMNS_WITH_TIMESTAMP,
            False,
            day_of_2024(4),
            Action.OVERWRITE,
            None,
        ),
        (
            SPEC,
            Mode.INCREMENTAL,
            COLUMNS_WITH_TIMESTAMP,
            True,
            None,
            Action.MIRROR,
            None,
        ),
        (SPEC, Mode.INCREMENTAL, ["id"], True, day_of_2024(4), Action.MIRROR, None),
        (
            SPEC,
            Mode.SNAPSHOT,
            COLUMNS_WITH_TIMESTAMP,
            True,
            day_of_2024(4),
            Action.MIRROR,
            None,
        ),
        (
            SPEC,
            Mode.HISTORICAL,
            COLUMNS_WITH_TIMESTAMP,
            True,
            day_of_2024(4),
            Action.OVERWRITE,
            None,
        ),
        (
            TableSpec("leads"),
            Mode.INCREMENTAL,
            COLUMNS_WITH_TIMESTAMP,
            True,
            day_of_2024(4),
            Action.OVERWRITE,
            None,
        ),
        (
            replace(SPEC, is_feed=True),
            Mode.SNAPSHOT,
            COLUMNS_WITH_TIMESTAMP,
            True,
            day_of_2024(4),
            Action.UPSERT,
            None,
        ),
    ],
)
def test_only_full_read_allows_deletes(
    spec, mode, columns, table_exists, watermark, action, since
):
    plan = plan_read(spec, mode, columns, table_exists, watermark)
    assert (plan.action, plan.selection.since) == (action, since)


def test_config_table_supports_optional_business_keys():
    base_schema = "table_name string, key_column string, target_table string, is_excluded boolean, is_required boolean"
    rows = [
        ("a", "key", None, False, False, "id, day"),
        ("b", "", None, False, False, None),
    ]
    specs = specs_from_config(create_df(f"{base_schema}, business_keys string", *rows))
    assert [spec.keys for spec in specs] == [("id", "day"), ()]
