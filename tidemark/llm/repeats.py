"""What sentence and line deduplication share: find later occurrences of passages, and cut them out.

An occurrence is a row of ``doc``, the character range ``start`` to ``stop``, a ``hash`` and a ``proof``. Two
occurrences are the same passage if they agree in both of the last two.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_udf
from tidemark.llm.corpus import Corpus
from tidemark.llm.staging import Staging, shuffle_join

Range = tuple[int, int]


def find_duplicate_ranges(
    hashes: DataFrame, occurrences: DataFrame, staging: Staging
) -> DataFrame:
    """Per ``doc``, the ``starts`` and ``stops`` of the occurrences that are not their passage's first.

    ``hashes`` has the hash of every occurrence. Counting it first leaves few occurrences whose proofs need comparing.
    """
    return find_non_first_ranges(
        filter_duplicate_hashes(occurrences, hashes, staging), staging
    )


def filter_duplicate_hashes(
    rows: DataFrame, hashes: DataFrame, staging: Staging
) -> DataFrame:
    """The rows whose ``hash`` is in ``hashes`` more than once."""
    repeated = staging.table(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return shuffle_join(rows, repeated, "hash", "left_semi")


def find_non_first_ranges(occurrences: DataFrame, staging: Staging) -> DataFrame:
    """``repeated_ranges`` for occurrences that are all worth comparing."""
    candidates = staging.table(occurrences)
    place = F.struct("doc", "start")
    firsts = staging.table(
        candidates.groupBy("hash", "proof").agg(F.min(place).alias("first"))
    )
    later = shuffle_join(candidates, firsts, ["hash", "proof"]).filter(
        place != F.col("first")
    )
    # A set is bounded by the text's length, however many rows repeat the document.
    cuts = later.groupBy("doc").agg(
        F.collect_set(F.struct("start", "stop")).alias("cuts")
    )
    return cuts.select(
        "doc", F.col("cuts.start").alias("starts"), F.col("cuts.stop").alias("stops")
    )


def remove_text_ranges(
    corpus: Corpus, ranges: DataFrame, remove: Callable[[str, list[Range]], str]
) -> DataFrame:
    """The corpus's rows with each text as ``remove`` leaves it, plus ``n_cuts`` and ``removed_chars``."""

    def cut(
        text: str, starts: list[int] | None, stops: list[int] | None
    ) -> tuple[str, int, int]:
        if not starts:
            return text, 0, 0
        cuts = merge_ranges(starts, stops)
        rest = remove(text, cuts)
        return rest, len(cuts), len(text) - len(rest)

    cutter = text_udf(
        cut,
        f"struct<{corpus.text_column}: string, n_cuts: bigint, removed_chars: bigint>",
    )
    # Otherwise a filter on a result column would have every text cut a second time.
    cutter = cutter.asNondeterministic()
    return corpus.annotate(
        ranges, lambda found: cutter(corpus.text, found.starts, found.stops)
    )


def merge_ranges(starts: Sequence[int], stops: Sequence[int]) -> list[Range]:
    """Sorted ranges that neither touch nor overlap, and cover what the given ones cover."""
    merged: list[Range] = []
    for start, stop in sorted(zip(starts, stops)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
