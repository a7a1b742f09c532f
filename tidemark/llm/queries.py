"""Queries that run each operator on a corpus directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import os
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe
from tidemark.llm.corpus import to_valid_text
from tidemark.llm.exact_dedup import WHITE_SPACE, mark_exact_copies
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.merge_replay import Vocabulary
from tidemark.llm.mixing import mix_sources, tempered_weights
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.personal_data import IDENTIFIER_KINDS
from tidemark.llm.quality import QualityModel, train_quality_model
from tidemark.llm.sanitise import sanitise
from tidemark.llm.sentence_dedup import remove_repeated_sentences
from tidemark.llm.simhash import SimHash, mark_near_copies

# Weight each source by the square root of its size so that no source dominates the mix.
SOURCE_WEIGHTS = tempered_weights(2.0)
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=3)
MIN_QUALITY = 0.3
NUM_FOLDS = 5
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

EXACT_DUPLICATE_GROUPS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
        FROM documents)
    SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY normal) AS group_size,
           doc_id = first_value(doc_id) OVER best_first AS kept, sha256(normal) AS text_sha256
    FROM texts
    WINDOW best_first AS (PARTITION BY normal ORDER BY n_chars DESC, doc_id)"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        Path(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % NUM_FOLDS == 0, F.lit(True))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    return train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    )


def sentence_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages from each document that already occur earlier in the corpus."""
    deduped_df = remove_repeated_sentences(read_table(spark, sf_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_cuts", "removed_chars")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one shuffled epoch of the corpus, upsampling small sources and downsampling large ones."""
    return mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and a digest of its normalised text."""
    normalised_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITE_SPACE,
        to_valid_text("text"),
    )
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", F.sha2(normalised_text, 256)
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    marked_df = mark_near_copies(
        read_table(spark, sf_dir, "documents"), NEAR_DUPLICATE_SIMHASH
    )
    return marked_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, all masked spans, and the sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    scored_df = fit_quality_model(spark, docs, sf_dir).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, sf_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def bpe_round_trip_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, sf_dir, "documents"), load_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines from each document that already occur earlier in the corpus."""
    deduped_df = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_cuts", "removed_chars")


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, with counts of the words removed as duplicates and based on markup."""
    texts = extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "repeated_words", "marked_words"
    )
