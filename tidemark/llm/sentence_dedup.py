"""Remove repeated passages by hashing sliding spans of sentences."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tidemark.llm.batches import explode_texts, lengths_to_offsets
from tidemark.llm.corpus import Corpus
from tidemark.llm.repeats import Range, remove_text_ranges, find_duplicate_ranges
from tidemark.llm.staging import Staging

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace. Other punctuation,
# such as closing quotes or emphasis asterisks, may appear between the terminator and the whitespace.
SENTENCE_END = re.compile(
    r"[.!?…\n。！？](?:(?<=[\n。！？])\s*|[^\w\s.!?…。！？]*+\s+)"
)

# Kana and Han ideographs, which are written without spaces and average about two characters per word.
CJK_CHAR = re.compile(r"[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a span of consecutive sentences is unlikely to repeat by chance.

    A span qualifies if it has at least ``sentences`` sentences and ``min_words`` words. A span with at least
    ``long_words`` words qualifies regardless of sentence count, so passages of one or two long sentences are also
    detected. In Chinese and Japanese, two characters count as one word.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def spans(self, word_counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence ranges of the shortest qualifying spans that start or end at each sentence.

        Any longer qualifying span is covered by the minimal spans it contains, so it does not need its own hash.
        """
        offsets = lengths_to_offsets(word_counts)
        idx = np.arange(len(offsets))
        stops = np.maximum(
            idx + self.sentences, offsets.searchsorted(offsets + self.min_words)
        )
        stops = np.minimum(stops, offsets.searchsorted(offsets + self.long_words))
        starts = np.minimum(
            idx - self.sentences,
            offsets.searchsorted(offsets - self.min_words, "right") - 1,
        )
        starts = np.maximum(
            starts, offsets.searchsorted(offsets - self.long_words, "right") - 1
        )
        forward = (idx * len(idx) + stops)[stops < len(idx)]
        backward = (starts * len(idx) + idx)[starts >= 0]
        return np.divmod(np.union1d(forward, backward), len(idx))

    def occurrences(self, text: str) -> list[list[int]]:
        """Return the start, stop and two hash halves of every span. Whitespace is normalized before hashing."""
        boundaries = find_sentence_boundaries(text)
        words = [text[start:stop].split() for start, stop in pairwise(boundaries)]
        count_words = (
            _count_words_with_cjk
            if not text.isascii() and CJK_CHAR.search(text)
            else len
        )
        starts, stops = self.spans([count_words(sentence) for sentence in words])
        sentences = [f"{' '.join(sentence)} ".encode() for sentence in words]
        data = b"".join(sentences)
        pos = lengths_to_offsets([len(sentence) for sentence in sentences])
        digests = b"".join(
            [
                xxh3_128_digest(data[a:b])
                for a, b in zip(pos[starts].tolist(), pos[stops].tolist())
            ]
        )
        return [
            *np.array(boundaries)[[starts, stops]].tolist(),
            *np.frombuffer(digests, "<i8").reshape(-1, 2).T.tolist(),
        ]


def find_sentence_boundaries(text: str) -> list[int]:
    """Return each sentence's start offset, followed by the final end offset. Sentences include trailing whitespace."""
    start = len(text) - len(text.lstrip())
    boundaries = [start, *(match.end() for match in SENTENCE_END.finditer(text, start))]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def remove_repeated_sentences(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sentence in a span that already occurs earlier in the corpus, ordered by id and then position.

    Spans are compared by a 128-bit hash. Detection shuffles only hashes and positions; the texts are shuffled once
    to apply the removals. Returns every row with its deduplicated text, ``n_cuts`` and ``removed_chars``.

    Null texts and later duplicates of an entire text become empty. Texts too short to form a span are unchanged.
    Rows with the same id and text count as one document and are not deduplicated against each other. See the
    package documentation for other edge cases.
    """
    corpus = Corpus(docs, id_column, text_column)
    span_schema = "start int, stop int, hash bigint, proof bigint"
    with Staging("sentence-spans") as staging:
        spans = staging.table(
            explode_texts(corpus.texts(), rule.occurrences, span_schema)
        )
        duplicate_ranges = staging.result(find_duplicate_ranges(spans, spans, staging))
    return remove_text_ranges(corpus, duplicate_ranges, _remove_sentences)


def _count_words_with_cjk(words: list[str]) -> int:
    return sum(max(1, len(CJK_CHAR.findall(word)) // 2) for word in words)


def _remove_sentences(text: str, cuts: list[Range]) -> str:
    """Remove the given ranges, keeping the whitespace on the side with more newlines so that lines are not merged."""
    parts, cursor = [], 0
    for start, stop in cuts:
        retained = text[cursor:start]
        removed = text[start:stop]
        stripped = retained.rstrip()
        space_before = retained[len(stripped) :]
        space_after = removed[len(removed.rstrip()) :]
        use_space_after = stop == len(text) or space_after.count(
            "\n"
        ) > space_before.count("\n")
        parts.append(
            stripped + space_after if stripped and use_space_after else retained
        )
        cursor = stop
    return "".join(parts) + text[cursor:]
