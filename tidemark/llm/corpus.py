"""Build document keys and join per-document results back to the input rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import shuffle_join


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def to_valid_text(column: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns of the same name."""
    name = unused_column_name(df, "fields")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents. Operators work on narrow tables that hold the document key in column ``doc``."""

    rows: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    @property
    def text(self) -> Column:
        return to_valid_text(self.text_column)

    @property
    def key(self) -> Column:
        """A non-null document key that sorts by id with nulls last and is deterministic across task retries."""
        doc_id = F.col(self.id_column)
        return F.struct(
            doc_id.isNull().alias("unnamed"),
            doc_id.alias("id"),
            F.xxhash64(self.text).alias("version"),
        )

    def texts(self) -> DataFrame:
        return self.rows.select(self.key.alias("doc"), self.text.alias("text"))

    def annotate(
        self, results: DataFrame, columns: Callable[[Column], Column]
    ) -> DataFrame:
        """Left join ``results`` and add the fields of the struct that ``columns`` builds from each row's result.

        The result is null for unmatched rows. ``results`` must have at most one row per ``doc``.
        """
        join_key = unused_column_name(self.rows, "doc")
        result_column = unused_column_name(self.rows, "found")
        keyed_results = results.select(
            F.col("doc").alias(join_key),
            F.struct(*results.drop("doc").columns).alias(result_column),
        )
        joined = shuffle_join(
            self.rows.withColumn(join_key, self.key), keyed_results, join_key, "left"
        )
        return with_struct_fields(joined, columns(F.col(result_column))).drop(
            join_key, result_column
        )

    def without(self, excluded_docs: DataFrame) -> DataFrame:
        """Deduplicate rows by document key and drop the documents listed in ``excluded_docs``."""
        join_key = unused_column_name(self.rows, "doc")
        deduplicated = self.rows.withColumn(join_key, self.key).dropDuplicates(
            [join_key]
        )
        return shuffle_join(
            deduplicated,
            excluded_docs.select(F.col("doc").alias(join_key)),
            join_key,
            "left_anti",
        ).drop(join_key)
