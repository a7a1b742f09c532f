from tests.helpers import assert_rows_equal, day_of_2024, create_df
from tests.jobs.leads import make_leads_source
from tidemark import FrameSource, TableSpec
from tidemark.jobs.preview import detect_schema_drift


def test_schema_drift_is_reported_until_accepted(targets):
    def get_drift(schema: str, accept: bool = False):
        source = FrameSource(
            {"leads": create_df(schema), "excluded": create_df(schema)}
        )
        drift_df = detect_schema_drift(
            source, [TableSpec("excluded", is_excluded=True)], targets, accept
        )
        return drift_df.select("column_name", "drift")

    assert_rows_equal(get_drift("id int, a int, b int, c int"))
    for accept in (False, True):
        drift_df = get_drift("id int, b int, c string, d int", accept)
        assert_rows_equal(
            drift_df, ("a", "dropped"), ("b", "moved"), ("c", "retyped"), ("d", "added")
        )
    assert_rows_equal(get_drift("id int, b int, c string, d int"))
