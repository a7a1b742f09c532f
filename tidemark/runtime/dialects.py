"""Database-specific SQL statements."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Dialect:
    """SQL templates for querying a database's catalog and for renaming or swapping tables.

    In the templates, ``{stage}`` and ``{table}`` are the quoted staging and target table names, and
    ``{bare_table}`` is the target table name without its schema.

    Attributes:
        tables_sql: Lists the schema and name of every table and view.
        columns_sql: Lists the schema, table, name, position and type of every column.
        rename_sql: Renames a staging table to the target name, which must not already exist.
        swap_sql: Swaps the staging and target tables, for databases that cannot DROP and RENAME in one transaction.
        needs_key_index: Whether joins are slow without an index on the join key.
    """

    tables_sql: str
    columns_sql: str
    rename_sql: str
    swap_sql: str | None = None
    needs_key_index: bool = True


STANDARD = Dialect(
    tables_sql="SELECT TABLE_SCHEMA, TABLE_NAME FROM INFORMATION_SCHEMA.TABLES",
    columns_sql="""SELECT TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, ORDINAL_POSITION, DATA_TYPE
                   FROM INFORMATION_SCHEMA.COLUMNS""",
    rename_sql="ALTER TABLE {stage} RENAME TO {bare_table}",
)

SNOWFLAKE = replace(
    STANDARD,
    rename_sql="ALTER TABLE {stage} RENAME TO {table}",
    swap_sql="ALTER TABLE {stage} SWAP WITH {table}",
    needs_key_index=False,
)

DERBY = Dialect(
    tables_sql="SELECT SCHEMANAME, TABLENAME FROM SYS.SYSTABLES JOIN SYS.SYSSCHEMAS USING (SCHEMAID)",
    columns_sql="""SELECT SCHEMANAME, TABLENAME, COLUMNNAME, COLUMNNUMBER,
                          LOWER(CAST(COLUMNDATATYPE AS VARCHAR(128))) AS DATA_TYPE
                   FROM SYS.SYSTABLES JOIN SYS.SYSSCHEMAS USING (SCHEMAID)
                   JOIN SYS.SYSCOLUMNS ON REFERENCEID = TABLEID""",
    rename_sql="RENAME TABLE {stage} TO {bare_table}",
)


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a URL of the form ``jdbc:<database>:...``."""
    return {"derby": DERBY, "snowflake": SNOWFLAKE}.get(url.split(":")[1], STANDARD)


def quote_identifier(*parts: str) -> str:
    """Build a quoted, optionally qualified identifier in standard SQL."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def quote_table_name(table: str) -> str:
    """Quote each part of a configured table name such as ``database.schema.table``."""
    return quote_identifier(*table.split("."))
