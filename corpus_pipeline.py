"""Turn raw documents into a shuffled, tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output, and null text is treated as
an empty string. See ``tidemark.llm`` for how null and duplicate ids are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, queries
from tidemark.llm.corpus import unused_column_name, to_valid_text
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import mix_sources
from tidemark.llm.resuming import resume_stages
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.staging import Staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all if there are no labels."""
    score_column = unused_column_name(docs, "score")
    scored_df = queries.fit_quality_model(spark, docs, sf_dir).score(
        docs, score_column=score_column
    )
    return scored_df.filter(F.col(score_column) >= queries.MIN_QUALITY).drop(
        score_column
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line blocks and recompute ``n_chars``. Drop documents that become blank as a result."""
    deduped_df = remove_repeated_lines(_pack_operator_inputs(docs, "doc_id", "text"))
    filtered_df = deduped_df.filter((F.col("n_cuts") == 0) | F.col("text").rlike(r"\S"))
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each group."""
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_SIMHASH)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle. Upsampled copies keep their id."""
    mixed_df = mix_sources(
        _pack_operator_inputs(docs, "doc_id", "text", "source"), queries.SOURCE_WEIGHTS
    )
    return mixed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether they decode back to its text."""
    return bpe.encode(docs, queries.load_vocabulary(), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == to_valid_text("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("mix_sources", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results in the shared staging directory."""
    *cleaning_stages, (_, mixing_stage), (_, encoding_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with Staging("corpus") as staging:
        for _, stage in cleaning_stages:
            docs = staging.only_table(stage(spark, docs, sf_dir))
        docs = staging.result(mixing_stage(spark, docs, sf_dir))
    return encoding_stage(spark, docs, sf_dir)


def resume(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like ``run``, but checkpoint intermediate results in ``work_folder`` so that a rerun skips completed stages."""
    *upstream_stages, (_, encoding_stage) = STAGES
    docs = resume_stages(
        upstream_stages,
        queries.read_table(spark, sf_dir, "documents"),
        sf_dir,
        work_folder,
    )
    return encoding_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled, tokenized training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result; name it again to resume after a stop",
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    tokens_df = (
        resume(spark, args.corpus, args.work) if args.work else run(spark, args.corpus)
    )
    tokens_df.write.parquet(args.output)


def _pack_operator_inputs(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs and pack non-text values into a ``row`` struct that its output cannot overwrite."""
    return docs.select(
        *input_columns, F.struct("*").withField("text", F.lit("")).alias("row")
    )


if __name__ == "__main__":
    main()
