"""Score text quality by logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Shards are trained in parallel and their states are averaged after each
epoch (iterative parameter mixing, McDonald et al., 2010).
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, tanh
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, text_udf, use_small_batches
from tidemark.llm.corpus import Corpus, to_valid_text
from tidemark.llm.staging import Staging, shuffle_join

# Matches a word or a run of ASCII symbols in UTF-8 bytes.
TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")

# Sentinel for a token that repeats the previous one. It is outside the CRC-32 range, so it cannot collide.
REPEAT_FLAG = 1 << 32

# The odd multiplier of Fibonacci hashing: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``order`` tokens into 2 ** ``bits`` features, followed by one bias feature."""

    order: int = 2
    bits: int = 18

    def __post_init__(self):
        if self.order < 1 or not 1 <= self.bits <= 24:
            raise ValueError("order must be positive, and bits from 1 to 24")

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted feature indices and their counts. All consecutive repeats map to the same sentinel token."""
        tokens = np.fromiter(map(crc32, TOKEN_PATTERN.findall(text)), np.uint64)
        tokens[1:][tokens[1:] == tokens[:-1]] = REPEAT_FLAG
        ngrams = [tokens * HASH_MULTIPLIER]
        for offset in range(1, self.order):
            ngrams.append((ngrams[-1][:-1] + tokens[offset:]) * HASH_MULTIPLIER)
        features, counts = np.unique(
            (np.concatenate(ngrams) >> (64 - self.bits)).astype(np.int32),
            return_counts=True,
        )
        return features, counts.astype(np.int32)

    def vector(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the sparse input vector, with bias. Square-root frequencies have unit L2 norm at any text length."""
        return np.append(features, self.size - 1), np.append(
            np.sqrt(counts / max(counts.sum(), 1)), 1.0
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL with L1 and L2 penalties and a per-feature learning rate of ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 10.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.005

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the accumulators in closed form."""
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. Its rows are the linear terms and summed squared gradients."""
        linear = state[0, features]
        grad_sq_sum = state[1, features]
        weights = self.weights(linear, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[0, features] = (
            linear
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[1, features] = new_grad_sq_sum


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with one weight per ``hasher`` feature, so its size is independent of the corpus."""

    hasher: NgramHasher
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        features, values = self.hasher.vector(*self.hasher.counts(text))
        return _sigmoid(self.weights[features] @ values)

    def score(
        self, docs: DataFrame, *, text_column: str = "text", score_column: str = "score"
    ) -> DataFrame:
        """Add a column with the probability of label 1, computed from each row's full text alone, without a shuffle.

        Null and empty texts are scored from the bias only. Identical texts get identical scores.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = text_udf(
            lambda text: broadcast_model.value.probability(text), "double"
        )
        return docs.withColumn(
            score_column, score_udf(to_valid_text(text_column).cast("binary"))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    learner: Ftrl = Ftrl(),
    *,
    max_examples: int = 30_000,
    epochs: int = 3,
    examples_per_shard: int = 8_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``. The result does not depend on partitioning.

    Samples the ``max_examples`` labelled ids with the smallest hashes and builds one example per id. For duplicate
    ids, the text with the smallest hash is used and the labels are averaged. Rows with a null label or id are ignored.
    With no training examples, every text scores 0.5.
    """
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = shuffle_join(
        doc_labels,
        docs.select(F.col(id_column).alias("id")).distinct(),
        "id",
        "left_semi",
    )
    ngram_counts = text_udf(
        hasher.counts, "struct<features: array<int>, counts: array<int>>"
    )(F.col("text").cast("binary"))
    state = np.zeros((2, hasher.size))
    with Staging("quality-examples") as staging, use_small_batches(docs.sparkSession):
        sample = staging.table(
            matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
        )
        texts = (
            Corpus(docs, id_column, text_column)
            .texts()
            .join(F.broadcast(sample), F.col("doc.id") == F.col("id"))
        )
        deduped_df = texts.groupBy("id", "label").agg(
            F.min("doc").alias("doc"), F.min_by("text", "doc").alias("text")
        )
        examples = staging.table(
            deduped_df.select("doc", "label", ngram_counts.alias("grams"))
        )
        # Averaging slows convergence, so use only as many shards as needed to bound task runtime.
        num_shards = max(1, ceil(examples.count() / examples_per_shard))
        for epoch in range(epochs):
            state = _run_epoch(examples, hasher, learner, state, epoch, num_shards)
    return QualityModel(hasher, learner.weights(*state))


def _run_epoch(
    examples: DataFrame,
    hasher: NgramHasher,
    learner: Ftrl,
    state: np.ndarray,
    epoch: int,
    num_shards: int,
) -> np.ndarray:
    """Train each shard from ``state``, streaming its examples in hash order, and return the mean of the new states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for label, features, counts in zip(
                batch["label"].to_pylist(), batch["features"], batch["counts"]
            ):
                learner.update(
                    local_state,
                    *hasher.vector(
                        features.values.to_numpy(), counts.values.to_numpy()
                    ),
                    label,
                )
        yield pa.record_batch([pa.array([local_state.tobytes()])], ["state"])

    shuffle_key = F.xxhash64(F.lit(epoch), "doc")
    sharded_df = examples.repartitionById(
        num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
    ).sortWithinPartitions(shuffle_key)
    shard_states = map_batches(
        sharded_df.select("label", "grams.*"), train_shard, "state binary"
    ).collect()
    broadcast_state.destroy()
    return np.mean(
        [np.frombuffer(row.state).reshape(state.shape) for row in shard_states]
        or [state],
        axis=0,
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * tanh(margin / 2)
