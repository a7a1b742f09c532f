"""Cluster near-duplicate documents by SimHash fingerprint, using deletion variants to find candidates.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs in at most one
bit. Two segment values are within one bit if they are equal, or become equal when one position is masked as a wildcard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tidemark.llm.batches import map_batches, text_udf
from tidemark.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from tidemark.llm.corpus import Corpus
from tidemark.llm.staging import Staging, shuffle_join

BITS = 64
SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and matching parameters. ``block_size`` only limits the work per block comparison."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    block_size: int = 1024

    def __post_init__(self):
        if (
            min(self.shingle_words, self.block_size) < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(
                f"shingle_words and block_size must be positive, and max_distance from 0 to {BITS - 1}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in over half of the XXH64 shingle hashes as a signed integer, or 0 if there are no words.

        Lowercasing and whitespace splitting are ASCII-only. A text with too few words yields one short shingle.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxh64_digest, shingles, repeat(self.seed))
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    def links(self, fingerprints: DataFrame, staging: Staging) -> DataFrame:
        """Return edges that connect exactly those distinct fingerprints that match directly or transitively.

        Variants are generated from distinct segment values, so at most two values share a signature, even in a
        skewed corpus. The fingerprints of two matching values are verified one block pair at a time, and each
        comparison emits a spanning forest instead of all matching pairs.
        """
        segments = fingerprints.select(
            "fingerprint", F.inline(F.array(*self._segments()))
        )
        value_counts = staging.table(segments.groupBy("low", "high", "value").count())
        hot_values = staging.table(
            value_counts.filter(F.col("count") > self.block_size).drop("high")
        )
        block_id = F.pmod(
            F.xxhash64("fingerprint"),
            F.ceil(F.coalesce("count", F.lit(1)) / self.block_size),
        )
        blocks = staging.table(
            segments.join(hot_values, ["low", "value"], "left")
            .groupBy("low", "value", block_id.alias("block"))
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        exact_matches = value_counts.filter("count > 1").select(
            "low", "value", F.col("value").alias("other_value")
        )
        matches = staging.table(
            exact_matches.unionByName(_find_one_bit_neighbors(value_counts))
        )
        other_blocks = blocks.toDF("low", "other_value", "other_block", "other_members")
        pairs = shuffle_join(
            shuffle_join(matches, blocks, ["low", "value"]),
            other_blocks,
            ["low", "other_value"],
        )
        pairs = pairs.filter("value != other_value OR block <= other_block").select(
            "members", "other_members"
        )
        return map_batches(pairs.hint("rebalance"), self._verify, EDGE_SCHEMA)

    def _segments(self) -> Iterator[Column]:
        """Yield one struct per segment with its bit range and the fingerprint masked to that range."""
        num_segments = self.max_distance // 2 + 1
        for low, high in pairwise(
            BITS * i // num_segments for i in range(num_segments + 1)
        ):
            mask = int.from_bytes(
                ((1 << high) - (1 << low)).to_bytes(BITS // 8), signed=True
            )
            value = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))
            yield F.struct(
                F.lit(low).alias("low"), F.lit(high).alias("high"), value.alias("value")
            )

    def _verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = []
            for members, other_members in zip(*batch.columns):
                left = members.values.to_numpy()
                right = other_members.values.to_numpy()
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_idx, right_idx = np.nonzero(distances <= self.max_distance)
                if len(left_idx):
                    forests.append(compute_star_edges(left[left_idx], right[right_idx]))
            if forests:
                yield pa.record_batch(
                    [np.concatenate(endpoints) for endpoints in zip(*forests)],
                    ["node", "root"],
                )


def mark_near_copies(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate cluster.

    Null, empty and blank texts have fingerprint zero and are matched like any other. ``component_id`` is null only
    if no document in the cluster has an id. Duplicate rows get the same result. See the package documentation for
    other edge cases.
    """
    corpus = Corpus(docs, id_column, text_column)
    return corpus.annotate(
        _cluster_near_duplicates(corpus, simhash),
        lambda result: F.struct(
            result.fingerprint.alias("fingerprint"),
            result.keeper.id.alias("component_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each cluster found by ``mark_near_copies``."""
    corpus = Corpus(docs, id_column, text_column)
    return corpus.without(
        _cluster_near_duplicates(corpus, simhash).filter("doc != keeper")
    )


def _find_one_bit_neighbors(segment_values: DataFrame) -> DataFrame:
    """Find pairs of segment values that differ in exactly one bit by joining on their single-wildcard signatures."""
    bit_mask = F.expr("shiftleft(1L, wildcard)")
    variants = segment_values.select(
        "low",
        "value",
        F.explode(F.sequence("low", F.col("high") - 1)).alias("wildcard"),
    )
    signature = [
        "low",
        "wildcard",
        F.col("value").bitwiseAND(F.bitwise_not(bit_mask)).alias("rest"),
    ]
    is_set = F.col("value").bitwiseAND(bit_mask) != 0
    zeros = variants.filter(~is_set).select(*signature)
    ones = variants.filter(is_set).select(*signature)
    matched = shuffle_join(zeros, ones, ["rest", "wildcard", "low"])
    return matched.select(
        "low",
        F.col("rest").alias("value"),
        F.col("rest").bitwiseOR(bit_mask).alias("other_value"),
    )


def _cluster_near_duplicates(corpus: Corpus, simhash: SimHash) -> DataFrame:
    """Return each ``doc`` with its ``fingerprint`` and ``keeper``, the first document in its cluster."""
    fingerprint = text_udf(simhash.fingerprint, "bigint")(F.col("text").cast("binary"))
    with Staging("near-copies") as staging:
        doc_fingerprints = staging.table(
            corpus.texts().select("doc", fingerprint.alias("fingerprint")).distinct()
        )
        fingerprints = staging.table(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
        )
        roots = connected_components(simhash.links(fingerprints, staging), staging)
        clustered = shuffle_join(
            fingerprints,
            roots.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        clustered = clustered.withColumn("root", F.coalesce("root", "fingerprint"))
        canonical_docs = staging.table(
            clustered.groupBy("root").agg(F.min("first").alias("keeper"))
        )
        canonical_lookup = shuffle_join(clustered, canonical_docs, "root").select(
            "fingerprint", "keeper"
        )
        return staging.result(
            shuffle_join(doc_fingerprints, canonical_lookup, "fingerprint")
        )
