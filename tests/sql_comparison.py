"""Compare a Spark job's output with the result of its reference SQL query in DuckDB."""

from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and query match in column names, order and types, and in rows, including duplicates."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:2]}; {len(missing)} missing, as {missing[:2]}"


def compare_jobs_concurrently(
    spark: SparkSession, data_dir: str, sql_by_job: Mapping[Job, str]
) -> dict[Job, Future]:
    """Run ``assert_matches_sql`` for each job and return the futures, keyed by job.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def compare(job: Job) -> None:
        assert_matches_sql(job(spark, data_dir), sql_by_job[job], data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in sql_by_job}


def get_selected_jobs(
    request: pytest.FixtureRequest, sql_by_job: Mapping[Job, str]
) -> dict[Job, str]:
    """Filter ``sql_by_job`` to the jobs passed as the ``job`` parameter of a selected test that uses this fixture."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    return {job: sql for job, sql in sql_by_job.items() if job in selected_jobs}


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    """Count rows by their ``repr`` so that NaN values compare equal."""
    return Counter(map(repr, _to_tuples(table)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
