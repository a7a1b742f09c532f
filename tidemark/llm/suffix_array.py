"""Find substrings shared across pages using a suffix array over their concatenated tokens."""

import numpy as np


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix offsets sorted by their first ``depth`` tokens, and their ranks. Equal prefixes share a rank.

    Uses prefix doubling: the n-token ranks at two positions combine into a rank over up to 2n tokens. Sorting deeper
    is unnecessary because a longer repeat is covered by its substrings of ``depth`` tokens. Tokens must be positive.
    """
    ranks, sorted_depth = tokens.astype(np.int64), 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        sort_keys = ranks << 32
        sort_keys[: max(len(sort_keys) - step, 0)] |= ranks[step:]
        suffixes = np.argsort(sort_keys)
        prefix_ranks = np.cumsum(np.diff(sort_keys[suffixes], prepend=0) != 0)
        sorted_depth += step
        if sorted_depth >= depth:
            return suffixes, prefix_ranks
        ranks[suffixes] = prefix_ranks


def count_pages_sharing_substring(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each token, return the maximum distinct page count of any covering substring of at least ``length`` tokens.

    ``page_ids`` holds the page number of each token. Each page must end with a unique sentinel token.
    """
    suffixes, prefix_ranks = sort_suffixes(tokens, length)
    prefix_page_keys = np.sort(prefix_ranks << 32 | page_ids[suffixes])
    pages_per_prefix = np.bincount(
        prefix_page_keys[np.diff(prefix_page_keys, prepend=0) != 0] >> 32
    )
    counts_by_start = np.empty(len(tokens), np.int32)
    counts_by_start[suffixes] = pages_per_prefix[prefix_ranks]
    return max_covering_counts(counts_by_start, length)


def max_covering_counts(counts_by_start: np.ndarray, length: int) -> np.ndarray:
    """Return the maximum count among the substrings covering each token, given counts indexed by start position."""
    max_counts = counts_by_start.copy()
    for offset in range(1, length):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return max_counts
