"""Edge-case tests for all document operators: nulls, duplicates, very long texts, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, create_df
from tests.llm.texts import paragraph, make_sentence
from tidemark.llm import bpe
from tidemark.llm.exact_dedup import mark_exact_copies
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.merge_replay import Vocabulary
from tidemark.llm.mixing import mix_sources, tempered_weights
from tidemark.llm.quality import train_quality_model
from tidemark.llm.sanitise import sanitise
from tidemark.llm.sentence_dedup import remove_repeated_sentences
from tidemark.llm.simhash import mark_near_copies

SCHEMA = "doc_id bigint, text string, source string"
LONG_TEXT = "\n".join(paragraph(i) for i in range(2_000)) + " " + "x" * 500_000
ROWS = [
    (None, None, None),
    (None, paragraph("unnamed"), "web"),
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", "web"),
    *[(4, f"{paragraph('twice')}\nWrite to someone@example.com.", "books")] * 2,
    (4, make_sentence("same id"), "books"),
    (5, LONG_TEXT, "books"),
]

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "Doc _doc found fields hash start count rate draw row host shard markup keeper id label `odd.name`".split()


def score(docs):
    return train_quality_model(
        docs, create_df("doc_id bigint, quality int", (4, 1), (5, 0)), epochs=1
    ).score(docs)


def encode(docs):
    return bpe.encode(
        docs, Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"xx": 256})
    )


def mix(docs):
    return mix_sources(docs, tempered_weights(1), epochs=20).filter("copy_no = 1")


def extract(docs):
    return extract_main_text(
        docs, id_column="doc_id", url_column="source", html_column="text"
    )


RESULT_COLUMNS = {
    remove_repeated_sentences: ["n_cuts", "removed_chars"],
    remove_repeated_lines: ["n_cuts", "removed_chars"],
    mark_exact_copies: ["keep_id", "group_size", "kept"],
    mark_near_copies: ["fingerprint", "component_id"],
    sanitise: ["spans"],
    score: ["score"],
    encode: ["token_ids"],
    mix: ["copy_no", "shuffle_key"],
    extract: ["repeated_words", "marked_words"],
}
parametrize_operators = pytest.mark.parametrize(
    "operator", RESULT_COLUMNS, ids=lambda operator: operator.__name__
)


@parametrize_operators
def test_preserves_edge_case_rows_and_overwrites_only_result_columns(operator):
    result_columns = RESULT_COLUMNS[operator]
    docs = create_df(SCHEMA, *ROWS).withColumns(
        {
            name.strip("`"): F.lit("mine")
            for name in [*CONFLICTING_COLUMNS, *result_columns]
        }
    )
    result = operator(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    unchanged_flags = [
        F.col(name).cast("string").eqNullSafe("mine")
        for name in [*CONFLICTING_COLUMNS, *result_columns]
    ]
    expected = [*[True] * len(CONFLICTING_COLUMNS), *[False] * len(result_columns)]
    assert row_multiset(result, "doc_id", "source", *unchanged_flags) == Counter(
        (doc_id, source, *expected) for doc_id, _, source in ROWS
    )


@parametrize_operators
def test_empty_input_returns_empty_result_with_all_columns(operator):
    result = operator(create_df(SCHEMA))
    assert result.collect() == [] and set(result.columns) == {
        "doc_id",
        "text",
        "source",
        *RESULT_COLUMNS[operator],
    }


def test_supports_custom_column_names_and_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    docs = spark.sql(
        "SELECT url, string(X'61FF62') AS body FROM VALUES ('b'), ('a') AS pages(url)"
    )
    result = mark_exact_copies(docs, id_column="url", text_column="body")
    assert row_multiset(result, "url", "keep_id", "kept") == {
        ("a", "a", True): 1,
        ("b", "a", False): 1,
    }
