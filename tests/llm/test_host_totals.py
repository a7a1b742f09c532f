import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.host_totals import SUBSTRINGS, ShardSender, answer, read_totals


def group_by_shard(tables: list[pa.Table]) -> dict[int, pa.Table]:
    combined = pa.concat_tables(tables[::-1])
    return {
        shard: combined.filter(pc.equal(combined["shard"], shard))
        for shard in sorted(set(combined["shard"].to_pylist()))
    }


def aggregate_and_reply(requests: list[pa.Table]) -> dict[int, pa.Table]:
    return group_by_shard(
        [answer(group) for group in group_by_shard(requests).values()]
    )


def test_prefilter_keeps_all_shared_hashes_and_totals_resolve_collisions():
    senders = [ShardSender("example.com", shard, 12) for shard in (0, 1)]
    shard_hashes = np.array(
        [[0, 2**60, 2**63, 2**64 - 1], [0, 2**61, 2**63 + 1, 2**64 - 1]], np.uint64
    )

    replies = aggregate_and_reply(
        [sender.marks(hashes) for sender, hashes in zip(senders, shard_hashes)]
    )
    for sender, hashes in zip(senders, shard_hashes):
        assert sender.may_be_shared(replies[sender.shard], hashes).tolist() == [
            True,
            False,
            True,
            True,
        ]

    replies = aggregate_and_reply(
        [
            sender.counts(SUBSTRINGS, hashes, np.array([1, 2, 3, 400]))
            for sender, hashes in zip(senders, shard_hashes)
        ]
    )
    assert read_totals(replies[0], SUBSTRINGS).tolist() == [
        (2, True),
        (2, True),
        (3, True),
        (800, True),
    ]
    assert read_totals(replies[1], SUBSTRINGS).tolist() == [
        (2, False),
        (2, True),
        (3, True),
        (800, False),
    ]
