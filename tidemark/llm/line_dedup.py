"""Deduplicate blocks of lines using content-defined chunking and a sliding window across chunk boundaries."""

import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.batches import explode_texts, text_udf, use_small_batches
from tidemark.llm.corpus import Corpus
from tidemark.llm.repeats import (
    Range,
    remove_text_ranges,
    find_non_first_ranges,
    filter_duplicate_hashes,
)
from tidemark.llm.staging import Staging, shuffle_join

# Modulus and base of the rolling hash.
PRIME = (1 << 61) - 1
BASE = 0x0F3A_9C27_5D81_B64F

TRAILING_NEWLINE_PATTERN = re.compile(r"\r?\n\Z")


@dataclass(frozen=True)
class LineChunker:
    """Splits text at content-defined boundaries, so a long block's interior is chunked the same at any position.

    A chunk ends after a line if the rolling hash of the last ``window`` lines is divisible by ``divisor``, subject
    to a minimum of ``min_lines`` and a maximum of ``max_lines``. A remainder shorter than ``min_lines`` is merged
    into the last chunk. Blank lines are not counted and belong to the preceding line.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self):
        if (
            min(self.window, self.divisor, self.min_lines) < 1
            or self.max_lines < self.min_lines
        ):
            raise ValueError(
                "window, divisor and min_lines must be positive, and max_lines at least min_lines"
            )

    def boundaries(self, line_hashes: list[int]) -> list[int]:
        """Return the starting line index of each chunk, followed by the end index of the last chunk."""
        if len(line_hashes) < self.min_lines:
            return []
        chunk_starts = [0]
        rolling_hash = 0
        oldest_weight = pow(BASE, self.window, PRIME)
        for index, line_hash in enumerate(line_hashes[: -self.min_lines]):
            oldest_hash = (
                line_hashes[index - self.window] if index >= self.window else 0
            )
            rolling_hash = (
                rolling_hash * BASE + line_hash - oldest_hash * oldest_weight
            ) % PRIME
            size = index + 1 - chunk_starts[-1]
            if size >= self.max_lines or (
                size >= self.min_lines and rolling_hash % self.divisor == 0
            ):
                chunk_starts.append(index + 1)
        return [*chunk_starts, len(line_hashes)]

    def occurrences(
        self, text: str
    ) -> tuple[list[int], list[int], list[int], list[bytes]]:
        """Return the start, stop, hash and bytes of every chunk and every sliding window of ``min_lines`` lines.

        Chunk boundaries near a block's ends depend on the surrounding lines, so the windows are needed to match the
        whole block. A range includes its trailing line breaks; its bytes do not.
        """
        starts, ends, line_hashes, offset = [], [], [], 0
        for line in text.split("\n"):
            if line and not line.isspace():
                body = line.removesuffix("\r")
                starts.append(offset)
                ends.append(offset + len(body))
                line_hashes.append(xxh3_64_intdigest(body.encode()))
            offset += len(line) + 1
        starts.append(len(text))
        windows = (
            (last - self.min_lines, last)
            for last in range(self.min_lines, len(ends) + 1)
        )
        blocks = sorted({*pairwise(self.boundaries(line_hashes)), *windows})
        contents = [
            text[starts[first] : ends[last - 1]].encode() for first, last in blocks
        ]
        hashes = [self.chunk_hash(content) for content in contents]
        return (
            [starts[first] for first, _ in blocks],
            [starts[last] for _, last in blocks],
            hashes,
            contents,
        )

    def chunk_hash(self, content: bytes) -> int:
        return xxh3_64_intdigest(content) - (1 << 63)


def remove_repeated_lines(
    docs: DataFrame,
    chunker: LineChunker = LineChunker(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate blocks of at least ``min_lines`` lines, keeping the first by id and then by position.

    Hashes only select candidates for byte comparison, so a collision removes nothing. Returns every row with its
    deduplicated text, ``n_cuts`` and ``removed_chars``. A single line repeated between different neighbours is kept,
    as is the first occurrence of every line.

    Null text becomes empty, text with fewer than ``min_lines`` lines is unchanged, and later duplicates of any other
    text become empty. Rows with the same id and text count as one document and are not deduplicated against each
    other. See the package docstring for other edge cases.
    """
    corpus = Corpus(docs, id_column, text_column)
    with Staging("line-chunks") as staging, use_small_batches(docs.sparkSession):
        ranges = staging.result(
            find_non_first_ranges(_candidates(corpus, chunker, staging), staging)
        )
    return remove_text_ranges(corpus, ranges, _remove_lines)


def _candidates(corpus: Corpus, chunker: LineChunker, staging: Staging) -> DataFrame:
    """Return the occurrences with a duplicate hash.

    Occurrences overlap, so bytes are attached only to these candidates, after the join.
    """

    def get_matching_occurrences(
        text: str, hashes: list[int]
    ) -> list[tuple[int, int, int, bytes]]:
        candidate_hashes = set(hashes)
        return [
            occurrence
            for occurrence in zip(*chunker.occurrences(text))
            if occurrence[2] in candidate_hashes
        ]

    hashes = staging.table(
        explode_texts(
            corpus.texts(), lambda text: [chunker.occurrences(text)[2]], "hash bigint"
        )
    )
    duplicate_hashes = filter_duplicate_hashes(hashes, hashes, staging)
    candidates_by_doc = staging.only_table(
        duplicate_hashes.groupBy("doc").agg(F.collect_set("hash").alias("hashes"))
    )
    occurrences_udf = text_udf(
        get_matching_occurrences,
        "array<struct<start: int, stop: int, hash: bigint, proof: binary>>",
    )
    # Otherwise the filter that Spark inserts before exploding an array would run the UDF twice on every text.
    occurrences_udf = occurrences_udf.asNondeterministic()
    return shuffle_join(corpus.texts(), candidates_by_doc, "doc").select(
        "doc", F.inline(occurrences_udf("text", "hashes"))
    )


def _remove_lines(text: str, cuts: list[Range]) -> str:
    gaps = pairwise([(0, 0), *cuts, (len(text), len(text))])
    remaining_text = "".join(text[stop:start] for (_, stop), (start, _) in gaps)
    return (
        remaining_text
        if text.endswith("\n")
        else TRAILING_NEWLINE_PATTERN.sub("", remaining_text)
    )
