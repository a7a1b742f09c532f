"""Mask personal identifiers (PII) and the co-occurring terms from which they could be inferred.

Following Sánchez and Batet (2016), the disclosure score of term t for entity c is PMI(c; t) / IC(c): their pointwise
mutual information divided by the information content of c. Probabilities are relative document frequencies over
distinct texts. A score of 1 means that t never occurs without c.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import explode_texts, map_batches, text_udf, slice_by_bytes
from tidemark.llm.corpus import Corpus, with_struct_fields
from tidemark.llm.personal_data import Span, canonicalize_identifier, find_identifiers
from tidemark.llm.repeated_rows import split_by_duplicate_id
from tidemark.llm.staging import BYTES_PER_LOOKUP_ROW, Staging, shuffle_join
from tidemark.runtime.tuning import BROADCAST_BYTES

TERM = re.compile(r"\w+")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# A task flushes its partial counts to the shuffle once it has buffered this many distinct terms.
TERMS_PER_FLUSH = 500_000


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds for replacing a term with its class (``generalise_at``) or removing it (``remove_at``).

    The term must co-occur with the entity in at least ``min_support`` distinct texts, since any rare word can
    co-occur with an entity once by chance.
    """

    generalise_at: float = 0.9
    remove_at: float = 1.0
    min_support: int = 2

    def __post_init__(self):
        if not 0 < self.generalise_at <= self.remove_at or self.min_support < 1:
            raise ValueError(
                "expected 0 < generalise_at <= remove_at, and a positive min_support"
            )

    def apply(
        self, text: str, disclosure_scores: Mapping[str, float]
    ) -> tuple[str, list[Span]]:
        """Return the sanitised text and the replaced spans, with offsets into the original text."""
        spans = find_identifiers(text)
        replacements = {span: f"[{span.kind.upper()}]" for span in spans}
        is_masked = bytearray(len(text))
        for span in spans:
            is_masked[span.start : span.end] = b"\1" * (span.end - span.start)
        for match in TERM.finditer(text) if disclosure_scores else ():
            score = disclosure_scores.get(match[0].lower())
            if score is not None and not all(is_masked[match.start() : match.end()]):
                replacements[Span("term", *match.span())] = (
                    "" if score >= self.remove_at else _classify_term(match[0])
                )
        parts, cursor = [], 0
        for span in sorted(replacements, key=lambda span: (span.start, -span.end)):
            if span.end > cursor:
                parts += [text[cursor : span.start], replacements[span]]
                cursor = span.end
        return "".join(parts) + text[cursor:], list(replacements)


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace identifiers with placeholders for their kind, and generalise or remove the terms that disclose them.

    Returns every row with sanitised text and a ``spans`` column holding the kind, start and end (character offsets
    into the original text) of its email addresses, IP addresses, cards, phones and terms, in that order. A disclosing
    term is masked in every document, even those that contain no identifier.

    Null texts become empty strings with no spans. Duplicate texts are counted once because they add no evidence. An
    entity that appears in every text cannot be disclosed. See the package documentation for other edge cases.
    """
    corpus = Corpus(docs, id_column, text_column)
    return_type = f"struct<{text_column}: string, spans: {SPANS_TYPE}>"
    with Staging("disclosure") as staging:
        disclosing_terms = staging.table(
            _find_disclosing_terms(_distinct_texts(corpus, staging), policy, staging)
        )
        (estimated_bytes,) = disclosing_terms.agg(
            F.sum(F.octet_length("term") + BYTES_PER_LOOKUP_ROW)
        ).first()
        if (estimated_bytes or 0) <= BROADCAST_BYTES.of(docs.sparkSession):
            broadcast_scores = docs.sparkSession.sparkContext.broadcast(
                dict(disclosing_terms.collect())
            )
            sanitise_udf = text_udf(
                lambda text: policy.apply(text, broadcast_scores.value), return_type
            )
            return with_struct_fields(docs, sanitise_udf(corpus.text))
        terms = explode_texts(
            corpus.texts(), lambda text: [list(_extract_terms(text))], "term string"
        )
        scores_by_term = F.map_from_entries(
            F.collect_set(F.struct("term", "disclosure"))
        )
        annotations = staging.result(
            shuffle_join(terms, disclosing_terms, "term")
            .groupBy("doc")
            .agg(scores_by_term.alias("terms"))
        )
    sanitise_udf = text_udf(
        lambda text, term_scores: policy.apply(text, dict(term_scores or ())),
        return_type,
    )
    return corpus.annotate(
        annotations, lambda annotation: sanitise_udf(corpus.text, annotation.terms)
    )


def _distinct_texts(corpus: Corpus, staging: Staging) -> DataFrame:
    """Return each distinct ``text`` with its SHA-256 digest as ``row``."""
    texts = corpus.texts().select(F.sha2("text", 256).alias("row"), "text")
    unique_df, duplicates_df = split_by_duplicate_id(texts, "row", staging)
    return (
        unique_df
        if duplicates_df is None
        else unique_df.union(staging.table(duplicates_df.dropDuplicates(["row"])))
    )


def _find_disclosing_terms(
    texts: DataFrame, policy: DisclosurePolicy, staging: Staging
) -> DataFrame:
    """Return each ``term`` that scores at least ``policy.generalise_at``, with its maximum ``disclosure`` score."""
    extracted_df = staging.table(
        explode_texts(
            texts,
            _extract_entities_and_terms,
            "entities array<string>, terms array<string>",
        )
    )
    mentions = extracted_df.select("row", F.explode("entities").alias("entity"))
    doc_set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(half), "row")).alias(half)
        for half in ("low", "high")
    ]
    entities = mentions.groupBy("entity").agg(
        F.count("*").alias("entity_docs"), *doc_set_hashes
    )
    # Entities that occur in exactly the same documents have identical statistics, so keep one representative.
    # Otherwise a few versions of an address list would produce a cross join of its addresses and its terms.
    entities = entities.filter(F.col("entity_docs") >= policy.min_support).groupBy(
        "entity_docs", "low", "high"
    )
    entities = staging.table(
        entities.agg(F.min("entity").alias("entity")).drop("low", "high")
    )
    cooccurrences = staging.table(
        shuffle_join(
            shuffle_join(mentions, entities, "entity"),
            extracted_df.select("row", "terms"),
            "row",
        )
        .select("entity", "entity_docs", F.explode("terms").alias("term"))
        .groupBy("entity", "entity_docs", "term")
        .agg(F.count("*").alias("shared_docs"))
        .filter(F.col("shared_docs") >= policy.min_support)
        .groupBy("term", "entity_docs")
        .agg(F.max("shared_docs").alias("shared_docs"))
    )
    partial_counts = map_batches(
        texts.select("text"), _count_terms, "term string, docs bigint"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("docs").alias("term_docs")
    )
    information_content = F.log(F.lit(texts.count()) / F.col("entity_docs"))
    mutual_information = information_content + F.log(
        F.col("shared_docs") / F.col("term_docs")
    )
    max_disclosure = F.max(F.try_divide(mutual_information, information_content)).alias(
        "disclosure"
    )
    term_scores = (
        shuffle_join(cooccurrences, doc_frequencies, "term")
        .groupBy("term")
        .agg(max_disclosure)
    )
    return term_scores.filter(F.col("disclosure") >= policy.generalise_at)


def _extract_terms(text: str) -> set[str]:
    return set(map(str.lower, set(TERM.findall(text))))


def _extract_entities_and_terms(text: str) -> tuple[list[list[str]], list[list[str]]]:
    entities = {canonicalize_identifier(text, span) for span in find_identifiers(text)}
    return ([list(entities)], [list(_extract_terms(text))]) if entities else ([], [])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        columns = [
            pa.array(list(counts), pa.string()),
            pa.array(list(counts.values()), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, ["term", "docs"])

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            for text in batch["text"][row_slice].to_pylist():
                counts.update(_extract_terms(text))
            if len(counts) >= TERMS_PER_FLUSH:
                yield flush()
    yield flush()


def _classify_term(term: str) -> str:
    return "[NUMBER]" if term.isdigit() else "[NAME]" if term[0].isupper() else "[WORD]"
