"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tests.helpers import create_df

SYLLABLES = "ka lo mi ren sto ü vé qua zi pol dra ex ño ul".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_sentence(seed: object, word_count: int = 10) -> str:
    return " ".join(words(seed, word_count)).capitalize() + "."


def paragraph(seed: object, sentences: int = 6) -> str:
    return " ".join(make_sentence((seed, i)) for i in range(sentences))


def create_documents_df(*rows: Sequence) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df("doc_id bigint, text string", *rows)


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> dict:
    """Collect a column into a dict keyed by ID, asserting that the IDs are unique."""
    pairs = df.select(id_column, column).collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def reference_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
