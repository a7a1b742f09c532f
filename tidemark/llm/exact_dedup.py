"""Find exact duplicates with composable polynomial fingerprints, then verify them chunk by chunk.

The fingerprint of bytes b is the sum of b[i] * BASE**i modulo PRIME. Each chunk contributes a partial hash, its own
fingerprint times BASE**offset, so the chunks of a very large text can be hashed by different tasks and summed in any
order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import explode_texts, text_udf
from tidemark.llm.corpus import Corpus
from tidemark.llm.staging import Staging, shuffle_join
from tidemark.runtime.frames import union_all

# Modulus and base of the polynomial.
PRIME = (1 << 61) - 1
BASE = 0x1B87_3593_CC9E_2D51

WHITE_SPACE = " \t\n\v\f\r"
GROUP_KEYS = ["fingerprint", "length"]


def without_white_space(text: str) -> bytes:
    return text.encode().translate(None, WHITE_SPACE.encode())


@dataclass(frozen=True)
class Fingerprinter:
    """Polynomial text hasher. ``normalise`` returns the bytes to compare, and ``chunk_bytes`` caps the bytes per row."""

    normalise: Callable[[str], bytes] = without_white_space
    chunk_bytes: int = 1 << 15
    prime: int = PRIME

    def __post_init__(self):
        if not 1 <= self.chunk_bytes <= 1 << 24 or not 2 <= self.prime <= PRIME:
            raise ValueError(
                "chunks of over 16 MiB or a modulus of over 61 bits would overflow the arithmetic"
            )

    @cached_property
    def _powers(self) -> np.ndarray:
        """The powers of the base, split into 31-bit halves so that a dot product with bytes fits in 63 bits."""
        factors = repeat(BASE, self.chunk_bytes - 1)
        powers = np.fromiter(
            accumulate(
                factors, lambda power, base: power * base % self.prime, initial=1
            ),
            np.int64,
        )
        return np.stack(np.divmod(powers, 1 << 31))

    def share(self, chunk: bytes, offset: int) -> int:
        """Return the partial hash that a chunk at byte ``offset`` contributes to its text's fingerprint."""
        high, low = (
            self._powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        return ((high << 31) + low) * pow(BASE, offset, self.prime) % self.prime

    def chunks(self, texts: DataFrame) -> DataFrame:
        """Normalise ``text`` and explode it into one row per chunk. An empty text produces one empty chunk."""

        def split_into_chunks(text: str) -> tuple[list[int], range, list[bytes]]:
            data = self.normalise(text)
            offsets = range(0, max(len(data), 1), self.chunk_bytes)
            return (
                [len(data)] * len(offsets),
                offsets,
                [data[offset : offset + self.chunk_bytes] for offset in offsets],
            )

        return explode_texts(
            texts, split_into_chunks, "length bigint, offset bigint, chunk binary"
        )

    def fingerprints(self, texts: DataFrame, staging: Staging) -> DataFrame:
        """Return the ``fingerprint``, normalised ``length``, original ``n_chars`` and number of ``rows`` per ``doc``.

        Single-chunk texts are hashed map-side. The chunks of longer texts are rebalanced across the cluster.
        """

        def hash_if_single_chunk(text: str) -> tuple[list, ...]:
            data = self.normalise(text)
            if len(data) > self.chunk_bytes:
                return [len(text)], [len(data)], [None], [text]
            return [len(text)], [len(data)], [self.share(data, 0)], [None]

        schema = "n_chars bigint, length bigint, share bigint, long_text string"
        first_pass = staging.table(explode_texts(texts, hash_if_single_chunk, schema))
        long_texts = first_pass.filter("share IS NULL").select(
            "doc", "n_chars", F.col("long_text").alias("text")
        )
        rebalanced_chunks = self.chunks(long_texts).hint("rebalance")
        partial_hashes = rebalanced_chunks.withColumn(
            "share", text_udf(self.share, "bigint")("chunk", "offset")
        ).drop("chunk")
        single_chunk_hashes = (
            first_pass.filter("share IS NOT NULL")
            .drop("long_text")
            .withColumn("offset", F.lit(0))
        )
        # Duplicate rows contribute the same partial hashes again, so divide the sum by the row count.
        row_count = F.count_if(F.col("offset") == 0)
        hash_sum = F.sum(F.col("share").cast("decimal(38,0)")) / row_count
        per_doc = partial_hashes.unionByName(single_chunk_hashes).groupBy(
            "doc", "n_chars", "length"
        )
        return per_doc.agg(
            (hash_sum % self.prime).cast("bigint").alias("fingerprint"),
            row_count.alias("rows"),
        )


def mark_exact_copies(
    docs: DataFrame,
    hasher: Fingerprinter = Fingerprinter(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row with its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    By default the comparison ignores ASCII whitespace. The document with the longest original text is kept, with ties
    broken by smallest id. Null, empty and blank texts form one group. Rows with the same id and text each count towards
    the group size and get the same result. See the package docstring for other edge cases.
    """
    corpus = Corpus(docs, id_column, text_column)

    def build_dedup_columns(result: Column) -> Column:
        return F.struct(
            F.when(result.isNull(), F.col(id_column))
            .otherwise(result.keeper.id)
            .alias("keep_id"),
            F.coalesce(result.group_size, F.lit(1)).alias("group_size"),
            F.coalesce(result.kept, F.lit(True)).alias("kept"),
        )

    return corpus.annotate(_find_duplicate_groups(corpus, hasher), build_dedup_columns)


def drop_exact_duplicates(
    docs: DataFrame,
    hasher: Fingerprinter = Fingerprinter(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row per group found by ``mark_exact_copies``, even if the kept row is itself duplicated."""
    corpus = Corpus(docs, id_column, text_column)
    return corpus.without(_find_duplicate_groups(corpus, hasher).filter("NOT kept"))


def _find_duplicate_groups(corpus: Corpus, hasher: Fingerprinter) -> DataFrame:
    """Return ``keeper``, ``group_size`` and ``kept`` for each ``doc`` that shares its fingerprint with another row."""
    with Staging("exact-copies") as staging:
        fingerprints = staging.table(hasher.fingerprints(corpus.texts(), staging))
        duplicate_keys = staging.table(
            fingerprints.groupBy(*GROUP_KEYS)
            .agg(F.sum("rows").alias("rows"))
            .filter("rows > 1")
            .select(*GROUP_KEYS)
        )
        pending = staging.table(
            shuffle_join(fingerprints, duplicate_keys, GROUP_KEYS, "left_semi")
        )
        chunks = staging.table(
            hasher.chunks(
                shuffle_join(corpus.texts(), pending.select("doc"), "doc", "left_semi")
            )
        )

        # Each iteration verifies one distinct text per fingerprint, so only hash collisions require a second.
        verified_dfs = []
        while not verified_dfs or not pending.isEmpty():
            compared = _compare_with_canonical_docs(pending, chunks, staging)
            verified_dfs.append(compared.filter("equal"))
            pending = compared.filter("NOT equal").select(*pending.columns)

        members = union_all(verified_dfs)
        group_sizes = staging.table(
            members.groupBy("keeper").agg(F.sum("rows").alias("group_size"))
        )
        is_canonical = (F.col("doc") == F.col("keeper")).alias("kept")
        return staging.result(
            shuffle_join(members, group_sizes, "keeper").select(
                "doc", "keeper", "group_size", is_canonical
            )
        )


def _compare_with_canonical_docs(
    pending: DataFrame, chunks: DataFrame, staging: Staging
) -> DataFrame:
    """Add each fingerprint's canonical document as ``keeper``, and an ``equal`` flag for whether all chunks match."""
    canonical_doc = F.min(F.struct(-F.col("n_chars"), "doc")).doc
    canonical_docs = staging.table(
        pending.groupBy(*GROUP_KEYS).agg(canonical_doc.alias("keeper"))
    )
    members = staging.table(shuffle_join(pending, canonical_docs, GROUP_KEYS))
    canonical_chunks = chunks.select(
        F.col("doc").alias("keeper"), "offset", F.col("chunk").alias("wanted")
    )
    canonical_chunks = staging.table(
        shuffle_join(canonical_chunks, canonical_docs, "keeper", "left_semi").distinct()
    )
    chunk_pairs = shuffle_join(
        shuffle_join(chunks.drop("length"), members, "doc"),
        canonical_chunks,
        ["keeper", "offset"],
    )
    all_chunks_equal = F.bool_and(F.col("chunk") == F.col("wanted")).alias("equal")
    return staging.table(chunk_pairs.groupBy(*members.columns).agg(all_chunks_equal))
