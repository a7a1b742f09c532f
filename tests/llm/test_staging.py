from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from tests.helpers import row_multiset, create_df, values
from tests.llm.texts import create_documents_df, paragraph
from tidemark.llm.sentence_dedup import remove_repeated_sentences
from tidemark.llm.staging import Staging


def are_files_deleted(df) -> bool:
    return bool(df.inputFiles()) and not any(
        Path(urlparse(file).path).exists() for file in df.inputFiles()
    )


def test_failure_deletes_staging_tables_and_keeps_results():
    with pytest.raises(ConnectionError), Staging("test") as staging:
        staged_df = staging.table(create_df("id int", [1]))
        result_df = staging.result(staged_df)
        raise ConnectionError
    assert are_files_deleted(staged_df) and values(result_df, "id") == [1]


def test_only_table_deletes_previous_table():
    with Staging("test") as staging:
        first_df = staging.only_table(create_df("id int", [1]))
        assert values(staging.only_table(first_df), "id") == [1] and are_files_deleted(
            first_df
        )


def test_bucketed_result_avoids_shuffle_and_leaves_catalog_unchanged(spark):
    tables_before = row_multiset(spark.sql("SHOW TABLES"))
    with Staging("test") as staging:
        bucketed_df = staging.bucketed_result(
            [create_df("id int", [1], [2]), create_df("id int", [2], [3])], ["id"], 3
        )
    counts_df = bucketed_df.groupBy("id").count()
    assert row_multiset(counts_df) == {(1, 1): 1, (2, 2): 1, (3, 1): 1}
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert row_multiset(spark.sql("SHOW TABLES")) == tables_before


def test_task_retries_do_not_change_results():
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    docs_df = create_documents_df(
        *((doc_id, paragraph(doc_id % 3)) for doc_id in range(6))
    ).coalesce(2)
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    assert row_multiset(remove_repeated_sentences(flaky_df)) == row_multiset(
        remove_repeated_sentences(docs_df)
    )
