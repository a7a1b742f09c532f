"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.texts import collect_by_id, create_documents_df
from tidemark.llm.personal_data import find_identifiers
from tidemark.llm.sanitise import DisclosurePolicy, sanitise

REFERENCE_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
REFERENCE_IP_PATTERN = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def extract_identifiers(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in find_identifiers(text)]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            ["a", "@", "b.c", ".", "_", "-", " ", "1.", "25.", "6", "0", "é"]
        ),
        max_size=20,
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    text = "".join(fragments)
    emails = [
        ("email", match[0]) for match in re.finditer(REFERENCE_EMAIL_PATTERN, text)
    ]
    ips = [
        ("ip", match[0])
        for match in re.finditer(REFERENCE_IP_PATTERN, text)
        if max(map(int, match[0].split("."))) <= 255
    ]
    assert [
        span for span in extract_identifiers(text) if span[0] != "card"
    ] == emails + ips


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 4111 1111-1111 1111.", [("card", "4111 1111-1111 1111")]),
        ("4111111111111112, 378282246310005, 0000 4111111111111111", []),
        ("999.1.2.3.4 192.0.2.255.7", [("ip", "192.0.2.255")]),
        (
            "+1 (555) 555-0100, +1 555 010, +1234567890123456",
            [("phone", "+1 (555) 555-0100")],
        ),
        (
            "+192.0.2.100 to a@b.example",
            [
                ("email", "a@b.example"),
                ("ip", "192.0.2.100"),
                ("phone", "+192.0.2.100"),
            ],
        ),
    ],
)
def test_matches_failing_validation_are_dropped_without_retry(text, expected):
    assert extract_identifiers(text) == expected


@pytest.mark.parametrize("run", ["a", "1", "1.", "a@", "+1 ", "9-"])
def test_scans_long_repetitive_input_in_linear_time(run):
    assert extract_identifiers(run * 300_000 + "x, to a@example.com")[0] == (
        "email",
        "a@example.com",
    )


def test_terms_are_removed_generalised_or_kept_by_disclosure_risk():
    pii_rows = [
        (1, "Zelda the oboist: z@example.com"),
        (2, "The oboist ZELDA, Z@example.com, Oakvale"),
        (3, "the oboist zelda <z@example.com> +192.0.2.100"),
    ]
    docs = create_documents_df(
        *pii_rows,
        (4, "the oboist"),
        (5, None),
        *((doc_id, f"the rest {doc_id}") for doc_id in range(6, 400)),
    )
    texts = collect_by_id(sanitise(docs), "text")
    assert [texts[doc_id] for doc_id in range(1, 7)] == [
        " the [WORD]: [EMAIL]",
        "The [WORD] , [EMAIL], Oakvale",
        "the [WORD]  <[EMAIL]> [PHONE]",
        "the [WORD]",
        "",
        "the rest 6",
    ]


def test_masks_name_in_text_without_identifier_and_excludes_duplicates_from_support(
    any_scale,
):
    texts = [
        "Quillon: q@example.com",
        "q@example.com is Quillon",
        "Ask Quillon",
        "a walrus",
    ]
    texts += ["walrus w@example.com"] * 2 + [f"this is page {i}" for i in range(400)]
    actual = collect_by_id(sanitise(create_documents_df(*enumerate(texts))), "text")
    assert [actual[doc_id] for doc_id in range(2, 6)] == [
        "Ask [NAME]",
        "a walrus",
        "walrus [EMAIL]",
        "walrus [EMAIL]",
    ]


def test_spans_match_brute_force_disclosure_scoring(any_scale):
    rng = random.Random(8)
    policy = DisclosurePolicy(generalise_at=0.6, min_support=2)
    corpus = []
    for _ in range(90):
        people = rng.sample(range(8), rng.choice([0, 0, 1, 2]))
        quasi_identifiers = [
            f"hint{person}{rng.randrange(3)}" for person in [*people, rng.randrange(8)]
        ]
        corpus.append(
            (
                [f"{person}.{octet}.0.0" for person in people for octet in (0, 1)],
                quasi_identifiers,
            )
        )
    corpus += corpus[:5]
    distinct_docs = {(tuple(entities), tuple(terms)) for entities, terms in corpus}
    doc_count = len(distinct_docs)

    def compute_disclosure(term: str, entity: str) -> float:
        joint_count = sum(
            entity in entities and term in terms for entities, terms in distinct_docs
        )
        entity_count = sum(entity in entities for entities, _ in distinct_docs)
        term_count = sum(term in terms for _, terms in distinct_docs)
        return (
            log(joint_count * doc_count / entity_count / term_count)
            / log(doc_count / entity_count)
            if joint_count >= 2
            else 0
        )

    pairs = {
        (term, entity)
        for entities, terms in corpus
        for term in terms
        for entity in entities
    }
    sensitive_terms = {
        term for term, entity in pairs if compute_disclosure(term, entity) >= 0.6
    }
    assert sensitive_terms and sensitive_terms != {term for term, _ in pairs}
    texts = [", ".join(terms + entities) for entities, terms in corpus]
    for doc_id, spans in collect_by_id(
        sanitise(create_documents_df(*enumerate(texts)), policy), "spans"
    ).items():
        entities, terms = corpus[doc_id]
        expected = entities + [term for term in terms if term in sensitive_terms]
        assert [texts[doc_id][span.start : span.end] for span in spans] == expected


def test_entity_in_every_document_is_masked_without_redacting_other_terms():
    result = sanitise(create_documents_df(*[(1, "Ask help@example.com")] * 3))
    assert_rows_equal(result.select("text"), *[["Ask [EMAIL]"]] * 3)
