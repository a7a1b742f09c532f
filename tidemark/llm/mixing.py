"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

from collections.abc import Callable, Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import Corpus, unused_column_name, to_valid_text
from tidemark.llm.repeated_rows import number_duplicates
from tidemark.llm.staging import Staging, with_join_hint, estimate_task_count

# Maps a source's name and size to its unnormalized weight.
Weights = Callable[[Column, Column], Column]

FRACTION_BITS = 52


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Weight sources by name, using the key None for a null source. Unlisted sources are excluded."""
    if not all(isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    return lambda source, size: F.coalesce(
        *(
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(0.0),
    )


def tempered_weights(temperature: float) -> Weights:
    """Weight sources by size ** (1 / temperature): 1 preserves corpus proportions, and higher values flatten them."""
    if temperature <= 0:
        raise ValueError("the temperature must be positive")
    return lambda source, size: F.pow(size, 1 / temperature)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    *,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``size``, ``target_share`` and sampling ``rate`` (mean copies per document) of each ``source``.

    Sizes are in characters, plus one separator per document. The mix is ``epochs`` times the size of the corpus.
    Shares are normalized over the sources that have rows.
    """
    if not isfinite(epochs) or epochs < 0:
        raise ValueError("epochs must be finite and not negative")
    size = F.sum(F.length(to_valid_text(text_column)) + 1).alias("size")
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(size)
    with Staging("source-rates") as staging:
        sources = staging.table(
            sizes.withColumn("weight", weights(F.col("source"), F.col("size")))
        )
        total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
        share = F.col("weight") / (total_weight or 1.0)
        rate = share * (epochs * (total_size or 0)) / F.col("size")
        return staging.result(
            sources.select(
                "source", "size", share.alias("target_share"), rate.alias("rate")
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    seed: int = 0,
    *,
    partition_size: int = 256 << 20,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times at its source's rate, then shuffle all copies.

    Returns one row per copy, with a 1-based ``copy_no``, ordered by ``shuffle_key``. Counts and order are derived
    from hashes of the seed, id, text and source, so they are independent of partitioning and deterministic across
    task retries. Target shares are met in expectation; their relative error falls with the square root of a source's
    copy count. If the mix is too large for the session's shuffle partitions, the partition count is increased so
    that each holds about ``partition_size`` characters.

    Rows with a null source are treated as a separate source. Null texts stay null and are weighted like empty ones.
    Duplicate rows each get their own count and shuffle keys, so a heavily duplicated row causes neither distorted
    shares nor partition skew. See the package docstring for other edge cases.
    """
    rates = compute_sampling_rates(
        docs, weights, epochs, source_column=source_column, text_column=text_column
    )
    (mix_size,) = rates.agg(F.sum(F.col("size") * F.col("rate"))).first()
    temp_columns = [
        unused_column_name(docs, name)
        for name in ("rated_source", "rate", "repeat", "draw", "count")
    ]
    join_key, rate_column, duplicate_no_column, hash_column, count_column = temp_columns
    rates = with_join_hint(
        rates.select(F.col("source").alias(join_key), F.col("rate").alias(rate_column)),
        join_key,
    )
    row_key = F.struct(
        Corpus(docs, id_column, text_column).key.alias("doc"),
        F.col(source_column).alias("source"),
    )
    copies = (
        number_duplicates(docs, id_column, row_key, duplicate_no_column)
        .withColumn(hash_column, F.xxhash64(F.lit(seed), row_key, duplicate_no_column))
        .join(rates, F.col(source_column).eqNullSafe(F.col(join_key)))
        .withColumn(
            count_column,
            poisson_quantile(
                _hash_to_unit_interval(F.col(hash_column)), F.col(rate_column)
            ),
        )
        .withColumn(
            "copy_no", F.explode(F.array_remove(F.sequence(F.lit(0), count_column), 0))
        )
        .withColumn(
            "shuffle_key", _hash_to_unit_interval(F.xxhash64(hash_column, "copy_no"))
        )
        .drop(*temp_columns)
    )
    # The keys are uniformly distributed, so equal-width ranges are balanced without a global sort's sampling pass.
    default_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = estimate_task_count(
        mix_size or 0, partition_size, default_partitions
    )
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Probability masses are computed in log space, since exp(-mean) underflows to zero for means above 745. The sum
    is truncated ten standard deviations above the mean, where the remaining tail is negligible in double precision.
    """

    def make_state(count: Column, log_mass: Column, mass_below: Column) -> Column:
        return F.struct(
            count.alias("count"), log_mass.alias("log_mass"), mass_below.alias("below")
        )

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc.below + F.exp(acc.log_mass)
        return F.when(cdf > probability, acc).otherwise(
            make_state(count, acc.log_mass + F.log(mean / count), cdf)
        )

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("int"))
    return F.aggregate(
        counts,
        make_state(F.lit(0), -mean, F.lit(0.0)),
        update_state,
        lambda acc: acc["count"],
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 64 - FRACTION_BITS) / float(
        1 << FRACTION_BITS
    )
