import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from tests.helpers import row_multiset, create_df
from tidemark.operators.snapshots import compute_key_lifetimes, infer_updates

COLUMNS = ("a", "b", "c")


@pytest.mark.parametrize("extracts", [1, 62, 63, 64, 130])
def test_key_lifetimes_match_brute_force(extracts):
    rng = random.Random(extracts)
    snapshot_ids = [3 * i - 5 for i in range(extracts)]
    presence_rates = {"always": 1, "mostly": 0.95, "seldom": 0.3, None: 0.6}
    occurrences = {
        (snapshot_id, key)
        for snapshot_id in snapshot_ids
        for key, rate in presence_rates.items()
        if rng.random() < rate
    }
    next_snapshot = dict(pairwise(snapshot_ids))
    expected = Counter()
    for key in presence_rates:
        for is_present, group in groupby(
            snapshot_ids, key=lambda snapshot_id: (snapshot_id, key) in occurrences
        ):
            run = list(group)
            expected[
                key, run[0], run[-1], len(run), next_snapshot.get(run[-1])
            ] += is_present
    df = create_df("extract int, key string", *occurrences, *occurrences)
    assert row_multiset(compute_key_lifetimes(df, "extract", ["key"])) == expected


def brute_force_pairs(
    snapshot_id: int, previous_rows: set[tuple], current_rows: set[tuple]
) -> list[tuple]:
    changed_indices = {
        (deleted, inserted): [
            i for i in range(len(COLUMNS)) if deleted[i] != inserted[i]
        ]
        for deleted in previous_rows - current_rows
        for inserted in current_rows - previous_rows
    }
    candidates = {
        pair: indices[0]
        for pair, indices in changed_indices.items()
        if len(indices) == 1
    }
    match_counts = Counter(row for pair in candidates for row in pair)
    return [
        (snapshot_id, *inserted, COLUMNS[i], deleted[i])
        for (deleted, inserted), i in candidates.items()
        if match_counts[deleted] == match_counts[inserted] == 1
    ]


def test_inferred_updates_match_brute_force(any_scale):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "A", "b", "c", "||"]
    snapshots = {
        snapshot_id: {tuple(rng.choices(texts, k=3)) for _ in range(30)}
        for snapshot_id in (1, 2, 5)
    }
    snapshots[5] |= {("a", "a", str(i)) for i in range(20)}
    expected = [
        pair
        for old_id, new_id in pairwise(snapshots)
        for pair in brute_force_pairs(new_id, snapshots[old_id], snapshots[new_id])
    ]
    rows = [
        (snapshot_id, *row)
        for snapshot_id, snapshot in snapshots.items()
        for row in snapshot
    ]
    updates_df = infer_updates(
        create_df("extract int, a string, b string, c string", *rows, *rows[::4]),
        "extract",
    )
    assert expected and row_multiset(updates_df) == Counter(expected)
