"""Load a sync's source, lake, warehouse and table settings from TOML. See the README for an example."""

import os
import tomllib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tidemark.errors import BadSettings
from tidemark.jobs.targets import Targets
from tidemark.runtime.database import BulkConnector, Database
from tidemark.runtime.retry import RetryPolicy
from tidemark.sinks.jdbc import JdbcWarehouse
from tidemark.sinks.lake import Lake
from tidemark.sinks.warehouse import ParquetWarehouse, Warehouse
from tidemark.sources.base import Source
from tidemark.sources.catalog import DEFAULT_SCHEMA
from tidemark.sources.jdbc import JdbcSource
from tidemark.sources.parquet import ParquetSource
from tidemark.spec import TableSpec

Section = Mapping[str, Any]


@dataclass(frozen=True)
class Settings:
    source: Source
    targets: Targets
    specs: Mapping[str, TableSpec]

    def spec(self, table: str) -> TableSpec:
        return self.specs.get(table) or TableSpec(table)


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load a settings file. Unknown sections and keys are rejected so that a typo cannot change what a run deletes."""
    try:
        return _build_settings(
            spark, **tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise BadSettings(f"{path}: {error}") from error


def _build_settings(
    spark: SparkSession,
    source: Section,
    lake: Section,
    warehouse: Section | None = None,
    retry: Section | None = None,
    tables: Mapping[str, Section] | None = None,
) -> Settings:
    specs = {name: _spec(name, **fields) for name, fields in (tables or {}).items()}
    target_counts = Counter(
        spec.target_table
        for spec in specs.values()
        if spec.target_table and not spec.is_excluded
    )
    if duplicate_targets := [
        target for target, count in target_counts.items() if count > 1
    ]:
        raise ValueError(
            f"several tables would overwrite each other in {duplicate_targets}"
        )
    warehouse_sink = None if warehouse is None else _build_warehouse(spark, **warehouse)
    targets = Targets(Lake(spark, **lake), warehouse_sink, RetryPolicy(**retry or {}))
    return Settings(_source(spark, **source), targets, specs)


def _source(spark: SparkSession, schema: str = DEFAULT_SCHEMA, **config: Any) -> Source:
    return (
        ParquetSource(spark, **config)
        if "folder" in config
        else JdbcSource(_database(spark, **config), schema)
    )


def _build_warehouse(
    spark: SparkSession, unquoted_names: bool = False, **config: Any
) -> Warehouse:
    if "folder" in config:
        return ParquetWarehouse(spark, **config)
    return JdbcWarehouse(_database(spark, **config), unquoted_names)


def _database(
    spark: SparkSession,
    url: str,
    options: Mapping[str, str] | None = None,
    options_from_env: Mapping[str, str] | None = None,
    connections: int = 8,
    bulk: Section | None = None,
) -> Database:
    return Database(
        spark,
        url,
        _options(options, options_from_env),
        connections,
        _build_connector(**bulk) if bulk else None,
    )


def _build_connector(
    format: str,
    options: Mapping[str, str] | None = None,
    options_from_env: Mapping[str, str] | None = None,
) -> BulkConnector:
    return BulkConnector(format, _options(options, options_from_env))


def _options(
    options: Mapping[str, str] | None, options_from_env: Mapping[str, str] | None
) -> dict[str, str]:
    """Merge literal options with those read from environment variables, which keep secrets out of the file."""
    options_from_env = options_from_env or {}
    if missing_vars := [
        env_var for env_var in options_from_env.values() if env_var not in os.environ
    ]:
        raise ValueError(f"the environment variables {missing_vars} are not set")
    secrets = {
        option: os.environ[env_var] for option, env_var in options_from_env.items()
    }
    return {option: str(value) for option, value in (options or {}).items()} | secrets


def _spec(name: str, overlap_hours: float = 0, **fields: Any) -> TableSpec:
    frozen_fields = {
        field: tuple(value) if isinstance(value, list) else value
        for field, value in fields.items()
    }
    return TableSpec(name, overlap=timedelta(hours=overlap_hours), **frozen_fields)
