"""Apply the merges of a byte-level BPE vocabulary to a batch of words, in rank order."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np

from tidemark.llm.batches import lengths_to_offsets

NONE = -1


class Vocabulary:
    """Token ranks, which also serve as token ids, and a lookup table from token pairs to merged tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # The last entry is a sentinel that matches no pair and keeps binary search results in bounds.
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, NONE)], np.int64
        ).T.copy()

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token for each pair, or NONE if there is no such token or either side is NONE."""
        pairs = np.int64(left) << 32 | np.int64(right)
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NONE)


class MergeReplay:
    """Applies merges using one linked list of tokens and an inverted index from mergeable pairs to their positions.

    Pairs are indexed by the rank of their merged token. A merge visits only the positions for its rank and reindexes
    only the two pairs adjacent to each. Stale entries are discarded lazily when their rank is processed.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        self._vocabulary = vocabulary
        # A NONE separator precedes and follows each word.
        self._gaps = lengths_to_offsets([len(word) + 1 for word in words])
        self._tokens = vocabulary.byte_tokens[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self._tokens[self._gaps] = NONE
        self._take_whole_tokens(words)
        self._next = np.arange(1, len(self._tokens) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._rank_at = np.full(len(self._tokens), NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        positions = np.arange(len(self._tokens) - 1, dtype=np.int32)
        for batch in np.array_split(positions, len(positions) // (1 << 18) + 1):
            self._file_pairs(batch)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges. Return the tokens, and each word's start offset followed by the last word's end offset."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                self._merge(rank, self._ready(rank, positions))
        token_positions = np.flatnonzero(self._tokens != NONE)
        return self._tokens[token_positions], token_positions.searchsorted(self._gaps)

    def _take_whole_tokens(self, words: Sequence[bytes]) -> None:
        """Encode each in-vocabulary word as a single token, whether or not merges would produce it."""
        word_tokens = np.array(
            [self._vocabulary.ranks.get(word, NONE) for word in words], np.int32
        )
        in_vocabulary = word_tokens != NONE
        self._tokens[:-1][np.repeat(in_vocabulary, np.diff(self._gaps))] = NONE
        self._tokens[self._gaps[:-1][in_vocabulary] + 1] = word_tokens[in_vocabulary]

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can be merged now while matching sequential left-to-right BPE on each word."""
        # Where pairs overlap, as in "aaaa", merge every other one.
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        selected = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

        # A merge can create a lower-rank pair, which takes priority, so defer the remaining merges in that word.
        left_tokens = self._tokens[self._previous[selected]]
        successors = self._next[self._next[selected]]
        left_tokens[1:][successors[:-1] == selected[1:]] = rank
        new_ranks = np.stack(
            [
                self._vocabulary.merged(left_tokens, rank),
                self._vocabulary.merged(rank, self._tokens[successors]),
            ]
        )
        preempting = selected[((new_ranks != NONE) & (new_ranks < rank)).any(axis=0)]
        if not len(preempting):
            return selected
        word_starts = self._gaps[self._gaps.searchsorted(positions) - 1]
        deferred = positions[
            preempting.searchsorted(positions) > preempting.searchsorted(word_starts)
        ]
        self._file(rank, deferred)
        return np.setdiff1d(selected, deferred, assume_unique=True)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._rank_at[right_positions] = NONE
        self._next[positions], self._previous[successors] = successors, positions
        predecessors = self._previous[positions]
        self._file_pairs(
            np.concatenate(
                [
                    positions,
                    predecessors[np.append(True, predecessors[1:] != positions[:-1])],
                ]
            )
        )

    def _file_pairs(self, positions: np.ndarray) -> None:
        """Index the pair that starts at each position."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=NONE))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            self._file(rank, positions[start:stop])

    def _file(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._index:
            self._index[rank] = []
            heapq.heappush(self._due, rank)
        self._index[rank].append(positions)
