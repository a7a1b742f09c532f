import random
from itertools import pairwise

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.texts import collect_by_id, create_documents_df, make_sentence
from tidemark.llm.line_dedup import LineChunker, remove_repeated_lines


def make_lines(seed: object, count: int) -> list[str]:
    return [make_sentence((seed, i)) for i in range(count)]


def brute_force_dedup(texts: list[str], chunker: LineChunker) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + chunker.min_lines, len(lines) + 1):
                if tuple(lines[start:stop]) in seen:
                    duplicate_indices.update(range(start, stop))
                seen.add(tuple(lines[start:stop]))
        deduplicated.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return deduplicated


@pytest.mark.parametrize(
    "collide", [False, True], ids=["real hash", "all hashes equal"]
)
def test_removes_only_exact_duplicates_of_earlier_blocks(collide):
    class CollidingChunker(LineChunker):
        def chunk_hash(self, content: bytes) -> int:
            return 0

    rng = random.Random(1)
    line_pool = make_lines("pool", 5)
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(2, 12))) for _ in range(50)]
    chunker = CollidingChunker() if collide else LineChunker()
    actual = collect_by_id(
        remove_repeated_lines(
            create_documents_df(*enumerate(texts)).repartition(4), chunker
        ),
        "text",
    )
    assert (
        actual
        == dict(enumerate(brute_force_dedup(texts, chunker)))
        != dict(enumerate(texts))
    )


def test_detects_duplicate_block_at_any_line_offset(any_scale):
    block = make_lines("block", 60)
    unique_lines = {
        doc_id: make_lines(doc_id, doc_id) + make_lines(-doc_id, 3)
        for doc_id in range(1, 9)
    }
    docs = create_documents_df(
        *(
            (doc_id, "\n".join(lines[:doc_id] + block + lines[doc_id:]))
            for doc_id, lines in unique_lines.items()
        )
    )
    for doc_id, text in collect_by_id(remove_repeated_lines(docs), "text").items():
        remaining_lines = text.split("\n")
        assert [line for line in remaining_lines if line not in block] == unique_lines[
            doc_id
        ]
        assert len(remaining_lines) - len(unique_lines[doc_id]) == (
            60 if doc_id == 1 else 0
        )


def test_fully_removes_short_duplicate_block_between_unique_lines(any_scale):
    texts, expected = {}, {}
    for doc_id in range(40):
        before = make_lines(("before", doc_id), doc_id % 3 + 1)
        after = make_lines(("after", doc_id), 2)
        texts[doc_id] = "\n".join(
            before + make_lines(("block", doc_id % 20), 2 + doc_id % 4) + after
        )
        expected[doc_id] = texts[doc_id] if doc_id < 20 else "\n".join(before + after)
    assert (
        collect_by_id(
            remove_repeated_lines(create_documents_df(*texts.items())), "text"
        )
        == expected
    )


def test_chunks_cover_all_lines_and_respect_size_limits():
    chunker = LineChunker(divisor=50, min_lines=3, max_lines=6)
    for line_count in range(3, 40):
        boundaries = chunker.boundaries(
            [random.Random(i).getrandbits(64) for i in range(line_count)]
        )
        assert (boundaries[0], boundaries[-1]) == (0, line_count)
        assert all(3 <= stop - start < 6 + 3 for start, stop in pairwise(boundaries))


def test_preserves_single_lines_blank_lines_and_duplicate_rows():
    text = "first\r\n\r\n  second"
    duplicate_text = "first\r\n\r\n  second\r\n"
    rows = [
        (1, text),
        (1, text),
        (3, "one line"),
        (4, "one line"),
        (5, "\n\n\n"),
        (6, "\n\n\n"),
    ]
    result = remove_repeated_lines(
        create_documents_df(*rows, (2, duplicate_text), (7, None))
    )
    assert_rows_equal(
        result,
        *((*row, 0, 0) for row in rows),
        (2, "", 1, len(duplicate_text)),
        (7, "", 0, 0)
    )
