import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows_equal, create_df
from tests.llm.texts import (
    collect_by_id,
    reference_components,
    create_documents_df,
    words,
)
from tidemark.llm.simhash import (
    SHINGLE_BATCH_SIZE,
    SimHash,
    drop_near_duplicates,
    mark_near_copies,
)
from tidemark.llm.staging import Staging


def reference_fingerprint(text: str) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@settings(deadline=None)
@given(st.text("aAÉé😀 \x1c \t\n\v", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert SimHash().fingerprint(text.encode()) == to_signed_int64(
        reference_fingerprint(text)
    )


def test_fingerprint_includes_all_shingle_batches():
    text = " ".join(words("long", SHINGLE_BATCH_SIZE + 5_000))
    assert SimHash().fingerprint(text.encode()) == to_signed_int64(
        reference_fingerprint(text)
    )


@pytest.mark.parametrize(
    "max_distance, block_size", [(0, 100), (1, 100), (3, 100), (3, 2), (4, 5)]
)
def test_connected_components_match_all_pairs_comparison(max_distance, block_size):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, -(2**63)}
    for bit_positions in [range(64)] * 25 + [range(32), range(32, 64), range(28, 36)]:
        base_hash = rng.getrandbits(64)
        for _ in range(14):
            fingerprints.add(
                to_signed_int64(
                    base_hash
                    ^ sum(
                        1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 5))
                    )
                )
            )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    with Staging("test") as staging:
        simhash = SimHash(max_distance=max_distance, block_size=block_size)
        edges = simhash.links(
            create_df("fingerprint bigint", *zip(fingerprints)), staging
        ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_transitive_near_duplicates_use_min_id_as_component_id(any_scale):
    texts = {-1: None, -2: "", -3: " \n"}
    for group in range(3):
        tokens = words(group, 400)
        for step in range(25):
            tokens[step * 7] = f"edit{step}"
            texts[100 * group + 24 - step] = " ".join(tokens)
    fingerprints = {
        doc_id: reference_fingerprint(text or "") for doc_id, text in texts.items()
    }
    expected = reference_components(
        texts,
        [
            (a, b)
            for a, b in combinations(texts, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 3
        for doc_id, root in expected.items()
    )
    assert (
        collect_by_id(
            mark_near_copies(create_documents_df(*texts.items())), "component_id"
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component():
    docs_df = create_documents_df(
        (2, "Same words here"),
        (2, "Same words here"),
        (None, "same  WORDS here"),
        (None, "other"),
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), (2, "Same words here"), (None, "other")
    )
