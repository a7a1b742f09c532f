"""Extract the main text of web pages by removing boilerplate repeated across a host's pages."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidemark.llm.batches import map_groups
from tidemark.llm.boilerplate import BoilerplateRule
from tidemark.llm.corpus import unused_column_name, to_valid_text
from tidemark.llm.large_hosts import extract_large_hosts
from tidemark.llm.repeated_rows import split_by_duplicate_id
from tidemark.llm.staging import (
    Staging,
    with_join_hint,
    shuffle_join,
    estimate_task_count,
)

# Captures the host of a URL, skipping any scheme, user info and "www." prefix.
HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"

EXTRACTED_TEXT_SCHEMA = (
    StructType()
    .add("text", StringType())
    .add("repeated_words", LongType())
    .add("marked_words", LongType())
)


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    *,
    shard_pages: int = 256,
    shard_bytes: int = 8 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its main ``text``, and add ``repeated_words`` and ``marked_words`` counts.

    Boilerplate is detected with a suffix array over each host's pages. Text that no other page repeats, such as
    reader comments or the menu of a single-page host, is then removed if the markup identifies it as boilerplate or
    places it outside the article. Blocks are joined with a single space.

    Large hosts are hash-partitioned into evenly sized shards of at most about ``shard_pages`` pages and
    ``shard_bytes``, each with its own suffix array. Counts are aggregated across shards, so sharding does not affect
    the result. Rows with the same id, URL and HTML are deduplicated before sharding and joined back to the result.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. Pages without a URL
    are grouped as one host. Pages with identical blocks are counted once, but all are returned. See the package
    docstring for other edge cases.
    """
    extract = partial(
        _extract_by_shard,
        rule=rule,
        shard_pages=shard_pages,
        shard_bytes=shard_bytes,
        columns=(id_column, url_column, html_column),
    )
    page_key = unused_column_name(pages, "page")
    with Staging("repeated-pages") as staging:
        unique_pages, duplicates = split_by_duplicate_id(pages, id_column, staging)
        if duplicates is None:
            return extract(unique_pages)
        content_hash = F.xxhash64(url_column, to_valid_text(html_column))
        duplicates = duplicates.withColumn(
            page_key,
            F.struct(F.col(id_column).alias("id"), content_hash.alias("version")),
        )
        deduplicated = staging.table(duplicates.dropDuplicates([page_key]))
        texts = staging.result(
            extract(unique_pages.withColumn(page_key, F.lit(None)).union(deduplicated))
        )
    duplicate_texts = shuffle_join(
        duplicates.drop(html_column, *EXTRACTED_TEXT_SCHEMA.names),
        texts.select(page_key, *EXTRACTED_TEXT_SCHEMA.names),
        page_key,
    )
    return (
        texts.filter(F.col(page_key).isNull())
        .drop(page_key)
        .union(duplicate_texts.drop(page_key))
    )


def _extract_by_shard(
    pages: DataFrame,
    rule: BoilerplateRule,
    shard_pages: int,
    shard_bytes: int,
    columns: tuple[str, str, str],
) -> DataFrame:
    id_column, url_column, html_column = columns
    host_column, shard_column, num_shards_column, markup_column = (
        unused_column_name(pages, name)
        for name in ("host", "shard", "shards", "markup")
    )
    with_host = pages.withColumns(
        {
            host_column: extract_host(F.col(url_column)),
            markup_column: to_valid_text(html_column),
        }
    )
    host_bytes = F.sum(F.octet_length(markup_column))
    num_shards = F.ceil(
        F.greatest(F.count("*") / shard_pages, host_bytes / shard_bytes)
    )
    with Staging("hosts") as staging:
        host_stats = staging.table(
            with_host.groupBy(host_column).agg(
                num_shards.alias(num_shards_column), host_bytes.alias("size")
            )
        )
        (html_bytes,) = host_stats.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
        large_hosts = staging.result(
            host_stats.filter(F.col(num_shards_column) > 1).drop("size")
        )

    with_num_shards = with_host.join(
        with_join_hint(large_hosts, host_column), host_column, "left"
    ).drop(html_column, *EXTRACTED_TEXT_SCHEMA.names)
    schema = StructType(
        [
            *with_num_shards.drop(host_column, num_shards_column, markup_column).schema,
            *EXTRACTED_TEXT_SCHEMA,
        ]
    )
    output_columns = schema.names

    def extract_group(group: pa.Table) -> pa.Table:
        extracted = map(pa.array, zip(*rule.extract(group[markup_column].to_pylist())))
        return pa.table(
            [
                *group.drop_columns(
                    [host_column, num_shards_column, markup_column]
                ).columns,
                *extracted,
            ],
            output_columns,
        )

    # Parsing costs far more per byte than the workloads that a session's shuffle partitions are usually sized for.
    num_tasks = estimate_task_count(
        html_bytes, shard_bytes, pages.sparkSession.sparkContext.defaultParallelism
    )
    texts = map_groups(
        with_num_shards.filter(F.col(num_shards_column).isNull()).repartition(
            num_tasks, host_column
        ),
        [host_column],
        extract_group,
        schema,
    )
    if large_hosts.isEmpty():
        return texts
    shard_id = F.pmod(
        F.xxhash64(id_column, url_column, markup_column), F.col(num_shards_column)
    )
    sharded_pages = with_num_shards.filter(
        F.col(num_shards_column).isNotNull()
    ).withColumn(shard_column, shard_id)
    return texts.union(
        extract_large_hosts(
            sharded_pages,
            (host_column, shard_column, num_shards_column, markup_column),
            rule,
            schema,
            num_tasks,
        )
    )


def extract_host(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), HOST_PATTERN, 1), F.lit(""))
