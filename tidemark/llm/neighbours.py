"""Approximate maximum inner product search using windows along multiple Hilbert curves."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    batch_udf,
    map_batches,
    lengths_to_offsets,
    split_batches_by_key,
)
from tidemark.llm.hilbert import KEY_BITS, HilbertCurves
from tidemark.llm.staging import Staging, shuffle_join
from tidemark.runtime.frames import create_small_frame

log = logging.getLogger(__name__)

HIT_SCHEMA = "probe bigint, id bigint, score double"
RESULT_SCHEMA = "query_id bigint, rank int, neighbour_id bigint, score double"

# Per-task memory limits: vector components per curve segment, and scores per matrix product.
SEGMENT_COMPONENTS = 1 << 22
SCORES_PER_BATCH = 1 << 21
MIN_SEGMENT_ROWS = 1024


@dataclass(frozen=True)
class CurveSearch:
    """Search settings: the number of ``curves``, the ``axes`` per curve, and the ``window`` on each side of a query.

    If ``window`` is not set, it is calibrated by running ``calibration_queries`` queries by brute force and choosing
    the smallest window that achieves ``target_recall``. The window is therefore small for clustered vectors and
    approaches a full scan for unstructured ones. The projections are fitted on a sample of ``fit_rows`` vectors,
    but every vector is indexed.
    """

    curves: int = 6
    axes: int = 12
    window: int | None = None
    target_recall: float = 0.96
    calibration_queries: int = 256
    fit_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.curves, self.calibration_queries, self.fit_rows) < 1
            or not 1 <= self.axes <= KEY_BITS
        ):
            raise ValueError(
                f"curves and sample sizes must be positive, and axes from 1 to {KEY_BITS}"
            )
        if not 0 < self.target_recall <= 1:
            raise ValueError("target_recall must be above 0 and at most 1")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: CurveSearch = CurveSearch(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as query_id, rank, neighbour_id and score.

    A query never matches its own id. The score is the double-precision inner product of the original vectors, with
    ties broken by the smaller id. Rows are dropped if the id is null, or the vector is null, zero or has a null or
    non-finite component. Duplicate ids keep the smallest vector. Shorter vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with Staging("neighbours") as staging:
        items, valid_queries = (
            staging.table(_select_valid_vectors(df, id_column, vector_column))
            for df in (vectors, queries)
        )
        if items.isEmpty() or valid_queries.isEmpty():
            return create_small_frame(vectors.sparkSession, [], RESULT_SCHEMA)
        # Deduplicate identical queries into one probe. Fetch k + 1 hits because self-matches are dropped later.
        probes = staging.table(
            valid_queries.groupBy("vector").agg(F.min("id").alias("id"))
        )
        points = items.withColumn("is_item", F.lit(True)).unionByName(
            probes.withColumn("is_item", F.lit(False))
        )
        norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, component: F.hypot(acc, component)
        )
        dim, max_norm = points.agg(
            F.max(F.size("vector")), F.max(F.when(F.col("is_item"), norm))
        ).first()

        sample = _to_padded_matrix(
            _sample_points(items, search.fit_rows)["vector"], dim
        )
        positions = _compute_curve_positions(
            points,
            HilbertCurves.fit(
                sample, max_norm, search.curves, search.axes, search.seed
            ),
            dim,
            staging,
        )
        window = search.window or _calibrate_window(
            items, probes, positions, k + 1, dim, search, staging
        )
        hits = _scan_windows(points, positions, window, k + 1, dim)
        top_hits = staging.table(
            _select_top_k(hits.distinct(), "probe", k + 1).drop("rank")
        )

        query_probes = shuffle_join(
            valid_queries.toDF("query_id", "vector"),
            probes.toDF("vector", "probe"),
            "vector",
        ).drop("vector")
        neighbours = _select_top_k(
            shuffle_join(query_probes, top_hits, "probe").filter("id != query_id"),
            "query_id",
            k,
        )
        return staging.result(
            neighbours.select(
                "query_id", "rank", F.col("id").alias("neighbour_id"), "score"
            )
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_df = vectors_df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_points(points: DataFrame, size: int) -> pa.Table:
    return points.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()


def _select_top_k(hits: DataFrame, partition_column: str, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(partition_column).orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, dim: int, staging: Staging
) -> DataFrame:
    """Compute each point's position on every curve (``places``): the number of indexed vectors that precede it.

    Rank-based positions split dense and sparse cells equally finely. A probe sorts immediately before the duplicates
    of its own vector, which are ordered by id, so its window includes those that win the tie-break.
    """

    def add_running_count(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items_seen = 0
        for batch in batches:
            counts = items_seen + lengths_to_offsets(
                batch["is_item"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("before", pa.array(counts[:-1]))
            items_seen = counts[-1]

    def compute_keys(vector: pa.Array, is_item: pa.Array) -> pa.Array:
        keys = curves.keys(
            _to_padded_matrix(vector, dim), ~is_item.to_numpy(zero_copy_only=False)
        )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    keyed_df = points.withColumn(
        "keys", batch_udf(compute_keys, "array<bigint>")("vector", "is_item")
    )
    keyed_df = staging.table(
        keyed_df.select("keys", F.xxhash64("vector").alias("content"), "is_item", "id")
    )
    entries = keyed_df.select(
        F.posexplode("keys").alias("curve", "key"), "content", "is_item", "id"
    )
    sorted_df = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    sorted_df = sorted_df.select(
        "curve", "is_item", "id", F.spark_partition_id().alias("part")
    )
    numbered_df = staging.table(
        map_batches(
            sorted_df, add_running_count, f"{sorted_df.schema.toDDL()}, before bigint"
        )
    )

    partition_ids, sizes = zip(
        *sorted(numbered_df.groupBy("part").agg(F.count_if("is_item")).collect())
    )
    offsets = create_small_frame(
        points.sparkSession,
        zip(partition_ids, accumulate(sizes, initial=0)),
        "part int, start bigint",
    )
    position = (
        F.col("start")
        + F.col("before")
        - F.col("curve").cast("bigint") * (sum(sizes) // len(curves.shifts))
    )
    positions = F.array_sort(
        F.collect_list(F.struct("curve", position.alias("place")))
    ).place.alias("places")
    return staging.table(
        numbered_df.join(F.broadcast(offsets), "part")
        .groupBy("is_item", "id")
        .agg(positions)
    )


def _calibrate_window(
    items: DataFrame,
    probes: DataFrame,
    positions: DataFrame,
    k: int,
    dim: int,
    search: CurveSearch,
    staging: Staging,
) -> int:
    """Return a window size that achieves the target recall on a sample of probes and fits at least ``k`` results."""
    sample = _sample_points(probes, search.calibration_queries)
    probe_ids = sample["id"].to_numpy()
    probe_vectors = _to_padded_matrix(sample["vector"], dim)

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_bounds = np.tile([0, len(batch)], (len(probe_ids), 1))
            ids = batch["id"].to_numpy()
            vectors = _to_padded_matrix(batch["vector"], dim)
            yield _rerank(probe_ids, probe_vectors, ids, vectors, full_bounds, k)

    ground_truth = staging.table(
        _select_top_k(map_batches(items, search_brute_force, HIT_SCHEMA), "probe", k)
    )
    probe_positions = positions.filter("NOT is_item").select(
        F.col("id").alias("probe"), F.col("places").alias("origins")
    )
    pairs = positions.filter("is_item").join(
        F.broadcast(probe_positions.join(F.broadcast(ground_truth), "probe")), "id"
    )
    min_distance = F.array_min(
        F.zip_with(
            "places", "origins", lambda item_pos, probe_pos: F.abs(item_pos - probe_pos)
        )
    )
    distances = pairs.select(min_distance.alias("gap")).toArrow()["gap"].to_numpy()
    window = max(
        int(np.quantile(distances, search.target_recall, method="higher")), 4 * k
    )
    log.info(
        "a window of %d rows has recall %.3f on %d queries",
        window,
        np.mean(distances <= window),
        len(probe_ids),
    )
    return window


def _scan_windows(
    points: DataFrame, positions: DataFrame, window: int, k: int, dim: int
) -> DataFrame:
    """Partition the curves into segments and return each probe's top ``k`` hits per segment its window overlaps."""
    segment_rows = max(MIN_SEGMENT_ROWS, min(window, SEGMENT_COMPONENTS // dim))
    max_position = positions.filter("is_item").count() - 1

    def get_segment_id(position: Column) -> Column:
        return F.floor(
            F.least(F.greatest(position, F.lit(0)), F.lit(max_position)) / segment_rows
        )

    def scan_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each segment's vectors, which sort first, then stream its probes, which may far outnumber them."""
        buffered_segment = None
        for (*segment, is_item), chunks in groupby(
            split_batches_by_key(batches, ["curve", "stretch", "is_item"]),
            itemgetter(0),
        ):
            if is_item:
                buffered_segment = segment
                items = pa.Table.from_batches(chunk for _, chunk in chunks)
                item_positions = items["place"].to_numpy()
                ids = items["id"].to_numpy()
                vectors = _to_padded_matrix(items["vector"], dim)
            elif segment == buffered_segment:
                for _, probes in chunks:
                    bounds = item_positions.searchsorted(
                        probes["place"].to_numpy()[:, None] + [-window, window + 1]
                    )
                    yield _rerank(
                        probes["id"].to_numpy(),
                        _to_padded_matrix(probes["vector"], dim),
                        ids,
                        vectors,
                        bounds,
                        k,
                    )

    positioned_df = shuffle_join(points, positions, ["is_item", "id"])
    positioned_df = positioned_df.select(
        "is_item", "id", "vector", F.posexplode("places").alias("curve", "place")
    )
    radius = F.when(F.col("is_item"), 0).otherwise(window)
    segment_ids = F.sequence(
        get_segment_id(F.col("place") - radius), get_segment_id(F.col("place") + radius)
    )
    partitioned_df = positioned_df.withColumn(
        "stretch", F.explode(segment_ids)
    ).repartition("curve", "stretch")
    return map_batches(
        partitioned_df.sortWithinPartitions(
            "curve", "stretch", F.desc("is_item"), "place"
        ),
        scan_segments,
        HIT_SCHEMA,
    )


def _rerank(
    probe_ids: np.ndarray,
    probes: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the top ``k`` rows within each probe's ``bounds``.

    Candidates are selected with a matrix product. Its rounding error depends on row position, so the candidates are
    rescored by summing in component order, which gives identical vectors identical scores in every task.
    """
    hits = [(probe_ids[:0], ids[:0], np.empty(0))]
    tolerance = (
        4 * np.finfo(float).eps * vectors.shape[1] * np.abs(vectors).max(initial=0)
    )
    block_size = max(1, SCORES_PER_BATCH // max(len(ids), 1))
    for offset in range(0, len(probes), block_size):
        block = slice(offset, offset + block_size)
        low = bounds[block].min()
        high = bounds[block].max()
        products = probes[block] @ vectors[low:high].T
        for probe_id, probe, (start, stop), row in zip(
            probe_ids[block], probes[block], bounds[block], products
        ):
            approx_scores = row[start - low : stop - low]
            threshold = (
                np.partition(approx_scores, -k)[-k] - tolerance * np.abs(probe).sum()
                if len(approx_scores) > k
                else -np.inf
            )
            candidates = start + np.flatnonzero(approx_scores >= threshold)
            scores = np.cumsum(vectors[candidates] * probe, axis=1)[:, -1]
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            hits.append(
                (np.full(len(top_k), probe_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*hits)], ["probe", "id", "score"]
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix of doubles, zero-padding each row to ``dim`` columns."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), dim))
    matrix[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix
