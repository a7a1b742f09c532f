import pytest

from tests.helpers import create_df
from tidemark.errors import ColumnNameCollision
from tidemark.functions.names import (
    clean_name,
    clean_name_expr,
    columns_except,
    find_column,
    quoted,
    with_clean_names,
)

CLEAN_NAMES = {
    "plain_name": "plain_name",
    "x.y": "x_y",
    "latency (ms)": "latency_ms_",
    "[k]": "_k_",
    "$": "_",
    "x_ y": "x__y",
    "é ñ": "é_ñ",
    "ét": "e_t",
    "名前 ²": "名前_²",
}


@pytest.mark.parametrize("raw, clean", CLEAN_NAMES.items())
def test_replaces_consecutive_special_characters_with_one_underscore(raw, clean):
    assert clean_name(raw) == clean
    assert clean_name(clean) == clean


def test_clean_name_expr_matches_clean_name():
    names_df = create_df("name string", *([raw] for raw in CLEAN_NAMES))
    assert (
        dict(names_df.select("name", clean_name_expr("name")).collect()) == CLEAN_NAMES
    )


def test_cleaning_preserves_column_order_and_values():
    df = with_clean_names(create_df("`b.c` int, `a ` string", (1, "x")))
    assert df.first().asDict() == {"b_c": 1, "a_": "x"}


@pytest.mark.parametrize("names", [("a b", "a-b"), ("A b", "a_B")])
def test_rejects_names_that_collide_after_cleaning(names):
    with pytest.raises(ColumnNameCollision, match=names[0]):
        with_clean_names(create_df("x int, y int").toDF(*names))


def test_column_lookups_are_case_insensitive():
    assert find_column(["Id", "STAMP"], "stamp") == "STAMP"
    assert find_column(["Id"], "stamp") is None
    assert columns_except(create_df("Id int, b int, c int"), "ID", "C") == ["b"]


def test_quoted_escapes_special_characters():
    name = "a`b. c"
    assert create_df("x int", [7]).toDF(name).selectExpr(quoted(name)).first()[0] == 7
