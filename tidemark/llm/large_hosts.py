"""Extract main text for hosts that are too large for one task, matching the single-task result.

Each shard is parsed once and written to a bucketed table, so its pages are not shuffled again. Successive rounds then
aggregate duplicate page counts, substring counts, word counts per slot and slot roles across shards. Most substrings
occur in only one shard, so shards first send a three-byte fingerprint of each, and send the full hash only if another
shard sent the same fingerprint.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType
from xxhash import xxh3_64_intdigest

from tidemark.llm.batches import map_batches, map_cogroups, map_groups
from tidemark.llm.boilerplate import BoilerplateRule, Site, split_counts_by_block
from tidemark.llm.host_totals import (
    COPIES,
    MESSAGE_SCHEMA,
    PLACES,
    SHARING,
    SUBSTRINGS,
    TALLIES,
    ShardSender,
    answer,
    read_shard_state,
    read_totals,
)
from tidemark.llm.staging import Staging, estimate_task_count
from tidemark.llm.stored_pages import SiteLayout, join_words, serialize, deserialize
from tidemark.llm.suffix_array import max_covering_counts, sort_suffixes

SHARD_KEYS = ("host", "shard")
SHARD_SCHEMA = (
    StructType()
    .add("host", StringType())
    .add("shard", LongType())
    .add("outline", BinaryType())
    .add("content", BinaryType())
)

# Number of waves in which the HTML is shuffled and parsed. Each frees its shuffle files before the next begins.
TASK_WAVES = 2

# Base of the polynomial hash of a substring, modulo 2 ** 64.
BASE = np.uint64(0x9E37_79B9_7F4A_7C15)


def extract_large_hosts(
    pages: DataFrame,
    columns: tuple[str, str, str, str],
    rule: BoilerplateRule,
    schema: StructType,
    num_tasks: int,
) -> DataFrame:
    """Replace ``columns`` (host, shard, the host's shard count and HTML) with each page's extraction result."""

    def parse_shard(group: pa.Table) -> pa.Table:
        inputs = group.select(list(columns))
        passthrough = group.drop_columns(list(columns))
        sender = ShardSender(*(column[0].as_py() for column in inputs.columns[:3]))
        site = Site(inputs[3].to_pylist(), rule)
        row = (
            sender.host,
            sender.shard,
            serialize((sender, SiteLayout(site))),
            serialize((join_words(site), passthrough)),
        )
        return pa.table([[value] for value in row], SHARD_SCHEMA.names)

    def extract_shard(shard: pa.Table, group: pa.Table) -> pa.Table:
        text, passthrough = deserialize(shard["content"][0].as_py())
        site, _ = _apply_host_counts(
            shard, group, read_shard_state(group, SHARING), rule, text
        )
        return pa.table(
            [*passthrough.columns, *map(pa.array, zip(*site.extracts()))], schema.names
        )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return map_groups(
            messages.repartition(num_buckets, *SHARD_KEYS),
            SHARD_KEYS,
            answer,
            MESSAGE_SCHEMA,
        )

    def run_round(
        step: Callable, shard_data: DataFrame, messages: DataFrame
    ) -> DataFrame:
        return aggregate_messages(
            map_cogroups(
                shard_data,
                messages,
                SHARD_KEYS,
                partial(step, rule=rule),
                MESSAGE_SCHEMA,
            )
        )

    keys = columns[:2]
    num_buckets = estimate_task_count(
        num_tasks, TASK_WAVES, pages.sparkSession.sparkContext.defaultParallelism
    )
    waves = [
        pages.filter(F.pmod(F.xxhash64(*keys), TASK_WAVES) == wave).repartition(
            num_buckets, *keys
        )
        for wave in range(TASK_WAVES)
    ]
    with Staging("large-hosts") as staging:
        shards = staging.bucketed_result(
            [map_groups(wave, keys, parse_shard, SHARD_SCHEMA) for wave in waves],
            SHARD_KEYS,
            num_buckets,
        )
        layouts = shards.drop("content")
        overlaps = staging.table(
            aggregate_messages(
                map_batches(
                    shards, partial(_emit_shard_hashes, rule=rule), MESSAGE_SCHEMA
                )
            )
        )
        substring_totals = staging.only_table(
            run_round(_count_substrings, shards, overlaps)
        )
        slot_totals = staging.result(
            run_round(_count_slot_words, layouts, substring_totals)
        )
        slot_totals = slot_totals.union(
            staging.result(run_round(_count_slot_roles, layouts, slot_totals))
        )
    return map_cogroups(shards, slot_totals, SHARD_KEYS, extract_shard, schema)


def _emit_shard_hashes(
    shards: Iterable[pa.RecordBatch], rule: BoilerplateRule
) -> Iterator[pa.RecordBatch]:
    """Emit each shard's page digests and substring fingerprints."""
    for batch in shards:
        for serialized_layout, content in zip(batch["outline"], batch["content"]):
            (sender, layout), (text, _) = deserialize(
                serialized_layout.as_py()
            ), deserialize(content.as_py())
            (_, token_hashes), page_starts = layout.tokens(text), layout.page_starts()
            digests, _ = _deduplicate_pages(token_hashes, page_starts)
            yield from sender.counts(
                COPIES, digests, np.ones(len(digests))
            ).to_batches()
            hashes, within_page = _hash_substrings(
                token_hashes, page_starts, rule.min_tokens
            )
            yield from sender.marks(np.sort(hashes[within_page])).to_batches()


def _count_substrings(
    shard: pa.Table, group: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Count pages per substring using a suffix array, and emit counts for substrings that other shards may contain.

    The shard state stores, per token, either the local count of the substring starting there or the negated index
    of its host-wide total.
    """
    (sender, layout), (text, _) = deserialize(shard["outline"][0].as_py()), deserialize(
        shard["content"][0].as_py()
    )
    (tokens, token_hashes), page_starts = layout.tokens(text), layout.page_starts()
    (_, first_indices), is_first_copy = _deduplicate_pages(
        token_hashes, page_starts
    ), np.zeros(len(page_starts) - 1, bool)
    is_first_copy[first_indices] = read_totals(group, COPIES)["is_first"]

    hashes, within_page = _hash_substrings(token_hashes, page_starts, rule.min_tokens)
    suffixes, intervals = sort_suffixes(tokens, rule.min_tokens)
    is_valid = within_page[suffixes]
    suffixes = suffixes[is_valid]
    is_new = np.diff(intervals[is_valid], prepend=-1) != 0
    substring_ids = np.cumsum(is_new) - 1
    hashes = hashes[suffixes[is_new]]
    page_indices = np.repeat(np.arange(len(is_first_copy)), np.diff(page_starts))[
        suffixes
    ]
    occurrences = np.sort(
        (substring_ids << 32 | page_indices)[is_first_copy[page_indices]]
    )
    counts = np.bincount(
        occurrences[np.diff(occurrences, prepend=-1) != 0] >> 32, minlength=len(hashes)
    )

    order = np.argsort(hashes)
    shared_ids = order[sender.may_be_shared(group, hashes[order])]
    # The empty substring occurs on every page and is emitted first, with hash 0.
    messages = sender.counts(
        SUBSTRINGS,
        np.insert(hashes[shared_ids], 0, 0),
        np.insert(counts[shared_ids], 0, is_first_copy.sum()),
    )
    counts[shared_ids] = -1 - np.arange(len(shared_ids))
    encoded_counts = np.ones(len(tokens), np.int32)
    encoded_counts[suffixes] = counts[substring_ids]
    return pa.concat_tables([messages, sender.note(PLACES, serialize(encoded_counts))])


def _count_slot_words(
    shard: pa.Table, group: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Store the highest host-wide page count of any substring covering each token, and emit word counts per slot."""
    (sender, _), encoded_counts = deserialize(shard["outline"][0].as_py()), deserialize(
        read_shard_state(group, PLACES)
    )
    totals = read_totals(group, SUBSTRINGS)["total"]
    page_counts = encoded_counts.astype(np.min_scalar_type(totals.max()))
    page_counts[encoded_counts < 0] = totals[-encoded_counts[encoded_counts < 0]]
    serialized_counts = serialize(
        (max_covering_counts(page_counts, rule.min_tokens), int(totals[0]))
    )
    return pa.concat_tables(
        [
            sender.note(SHARING, serialized_counts),
            _apply_host_counts(shard, group, serialized_counts, rule)[1],
        ]
    )


def _count_slot_roles(
    shard: pa.Table, group: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    return _apply_host_counts(shard, group, read_shard_state(group, SHARING), rule)[1]


def _apply_host_counts(
    shard: pa.Table,
    group: pa.Table,
    serialized_counts: bytes,
    rule: BoilerplateRule,
    text: bytes | None = None,
) -> tuple[Site, pa.Table | None]:
    """Apply the available host-wide slot totals. Return the shard's site and the next round's messages, if any."""
    (sender, layout), (counts, num_distinct_pages) = deserialize(
        shard["outline"][0].as_py()
    ), deserialize(serialized_counts)
    site = layout.site(rule, text)
    slot_digests = list(enumerate(site.slots.digests()))
    rounds = site.learn(
        split_counts_by_block(site.pages, layout.page_starts().tolist(), counts),
        num_distinct_pages,
    )
    for topic, counters in enumerate(rounds, TALLIES):
        entries = sorted(
            (digest ^ index, index, slot)
            for index in range(len(counters))
            for slot, digest in slot_digests
        )
        totals = read_totals(group, topic)["total"].tolist()
        if not totals:
            local_counts = np.array(
                [counters[index][slot] for _, index, slot in entries]
            )
            return site, sender.counts(
                topic, np.array([key for key, _, _ in entries], np.uint64), local_counts
            )
        for (_, index, slot), total in zip(entries, totals, strict=True):
            if total:
                counters[index][slot] = total
    return site, None


def _deduplicate_pages(
    token_hashes: np.ndarray, page_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct page digests in ascending order, and the index of the first page with each digest."""
    digests = [
        xxh3_64_intdigest(token_hashes[start:stop].tobytes())
        for start, stop in pairwise(page_starts)
    ]
    return np.unique(np.array(digests, np.uint64), return_index=True)


def _hash_substrings(
    token_hashes: np.ndarray, page_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the substring starting at each token, and whether that substring ends within its page."""
    hashes = np.ones(len(token_hashes), np.uint64)
    for offset in range(min(length, len(token_hashes))):
        hashes *= BASE
        hashes[: len(hashes) - offset] += token_hashes[offset:]
    return hashes, np.arange(len(hashes)) + length <= np.repeat(
        page_starts[1:], np.diff(page_starts)
    )
