import random
import unicodedata
from itertools import batched, pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df
from tests.llm.texts import collect_by_id, create_documents_df, paragraph
from tidemark.llm import bpe
from tidemark.llm.merge_replay import MergeReplay, Vocabulary
from tidemark.llm.queries import load_vocabulary

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(map(b"".join, pairwise(parts)))
        if pair in ranks
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=25), max_size=6),
)
def test_merge_replay_matches_reference_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    words = [text.encode() for text in texts]
    token_ids, offsets = MergeReplay(Vocabulary(ranks), words).run()
    actual = [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [reference_bpe_encode(word, ranks) for word in words]


@pytest.mark.parametrize("shard_bytes", [1, bpe.SHARD_BYTES])
def test_encode_matches_tiktoken_and_round_trips(vocabulary, shard_bytes):
    rng = random.Random(6)
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    texts = [
        None,
        "",
        "It's  we'll\t'RE <|endoftext|> 12345.6\r\n\n  日本語 😀\x00 \x1c\x1f\x85   end   ",
        "a" * 30_001 + " " * 3_000 + "=-" * 2_000,
        *(
            "".join(rng.choices([*rng.sample(assigned_chars, 50), *" '1a"], k=300))
            for _ in range(100)
        ),
        *map(paragraph, range(20)),
    ]
    reference = tiktoken.Encoding(
        "peer",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rows = bpe.encode(
        create_documents_df(*enumerate(texts)),
        vocabulary,
        round_trip=True,
        shard_bytes=shard_bytes,
    ).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # Each character follows a letter and a digit, and merges with either only if both are in the same pre-token.
    pairs = [bytes([prefix, byte]) for prefix in b"a1" for byte in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = [
        chr(code) for code in range(0x110000) if unicodedata.category(chr(code)) != "Cs"
    ]
    texts = [
        "".join(f"a{character}\n1{character}\n" for character in batch)
        for batch in batched(characters, 4096)
    ]
    reference = tiktoken.Encoding(
        "peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(
        create_documents_df(*enumerate(texts)).repartition(8), Vocabulary(ranks)
    )
    token_counts = collect_by_id(
        encoded_df.selectExpr("doc_id", "size(token_ids) AS size"), "size"
    )
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if token_counts[doc_id] != len(reference.encode_ordinary(text))
    ] == []


def test_decode_returns_null_for_null_or_unknown_token_ids():
    sequences = [[104, 300], [], [0xC3], None, [None], [256], [301], [-1]]
    decoded_df = bpe.decode(
        create_df("doc_id int, token_ids array<int>", *enumerate(sequences)),
        Vocabulary(BYTE_RANKS | {b"ey": 300}),
    )
    assert collect_by_id(decoded_df, "decoded") == dict(
        enumerate([b"hey", b"", b"\xc3", *[None] * 5])
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})
