"""Tests for the built-in corpus jobs and the pipeline on sample, edge-case and empty corpora."""

import html
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import row_multiset, create_df
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.texts import collect_by_id, paragraph, make_sentence, words
from tests.sql_comparison import assert_matches_sql
from tidemark.llm import bpe, queries

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return collect_by_id(queries.read_table(spark, folder, "documents"), "text")


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def write_corpus(folder, docs, *labels) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    create_df("doc_id bigint, quality int", *labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_exact_dedup_matches_reference_sql(spark, folder):
    assert_matches_sql(
        queries.exact_dedup(spark, folder), queries.EXACT_DUPLICATE_GROUPS_SQL, folder
    )


@pytest.mark.parametrize("job", [queries.sentence_dedup, queries.line_dedup])
def test_dedup_empties_later_duplicates_and_leaves_most_documents_unchanged(
    spark, folder, texts, job
):
    deduplicated = collect_by_id(job(spark, folder), "text")
    first_id_by_text = {texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)}
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and "\n" in text and len(text.split()) > 50
    ]
    assert duplicate_ids and all(deduplicated[doc_id] == "" for doc_id in duplicate_ids)
    assert sum(
        deduplicated[doc_id] == text for doc_id, text in texts.items()
    ) > 0.7 * len(texts)


def test_simhash_fingerprints_are_hex_encoded(spark, folder, texts):
    expected = {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(queries.simhash_dedup(spark, folder), "fingerprint") == expected
    )


def test_pii_spans_are_sorted_by_kind_then_offset(spark, tmp_path):
    # The addresses are synthetic test data.
    rows = [
        *((doc_id, f"😀 192.0.2.{doc_id} Zelda a@example.com") for doc_id in range(3)),
        (3, None),
    ]
    result = queries.personal_data(
        spark, write_corpus(tmp_path, create_df("doc_id bigint, text string", *rows))
    )
    identifier_spans = "email:18:31,ip:2:11"
    assert row_multiset(result.drop("doc_id")) == {
        (
            1,
            1,
            0,
            0,
            sha256_hex(identifier_spans),
            f"{identifier_spans},term:12:17",
            "😀 [IP]  [EMAIL]",
        ): 3,
        (0, 0, 0, 0, sha256_hex(""), "", ""): 1,
    }


def test_quality_model_is_accurate_on_held_out_documents(spark, folder):
    scores = queries.quality_scores(spark, folder).collect()
    labels = collect_by_id(queries.read_table(spark, folder, "labels"), "quality")
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.9
    )


def test_similar_vectors_meets_recall_target(spark, folder):
    vectors = collect_by_id(
        queries.read_table(spark, folder, "embeddings"), "embedding", "vec_id"
    )
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rankings = {
        query_id: ids[np.argsort(-(matrix @ vectors[query_id]))]
        for query_id in vectors
        if query_id % 20 == 0
    }
    expected = {
        (query_id, vec_id)
        for query_id, ranked_ids in rankings.items()
        for vec_id in ranked_ids[ranked_ids != query_id][:20]
    }
    actual = row_multiset(queries.similar_vectors(spark, folder), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(expected & actual.keys()) >= 0.9 * len(
        expected
    )


def test_token_digests_match_tiktoken(spark, folder, texts):
    ranks = queries.load_vocabulary().ranks
    reference = tiktoken.Encoding(
        "peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {
        doc_id: reference.encode_ordinary(text) for doc_id, text in texts.items()
    }
    expected = {
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256_hex(",".join(map(str, token_ids[doc_id]))),
            sha256_hex(texts[doc_id]),
        ): 1
        for doc_id in texts
    }
    assert row_multiset(queries.bpe_round_trip_digests(spark, folder)) == expected


def test_extract_page_texts_returns_article_text(spark, folder):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("<article>.*</article>", page)[0])
            ).split()
        )

    pages = collect_by_id(queries.read_table(spark, folder, "pages"), "html", "page_id")
    assert collect_by_id(
        queries.extract_page_texts(spark, folder), "text", "page_id"
    ) == {page_id: extract_article(pages[page_id]) for page_id in pages}


def test_each_pipeline_stage_takes_effect_and_preserves_extra_columns(spark, tmp_path):
    texts = {
        doc_id: f"{paragraph(doc_id)}\n{make_sentence(doc_id)}" for doc_id in range(40)
    }
    texts[39] = "\n".join(paragraph(("long", i)) for i in range(2_000))
    # The low-quality documents are synthetic test data.
    low_quality = {
        doc_id: "!! ".join(words(doc_id, 50)).upper() for doc_id in range(100, 120)
    }
    duplicates = {200: texts[0], 201: texts[1].replace("\n", " ")}
    edge_cases = [(None, paragraph("unnamed")), (2, texts[2]), (300, None), (301, "")]
    corpus = [*(texts | low_quality | duplicates).items(), *edge_cases]
    rows = [
        (doc_id, text, None, None if doc_id == 5 else "web", None)
        for doc_id, text in corpus
    ]
    extra_columns = {
        name: F.lit("mine") for name in ("score", "n_cuts", "copy_no", "row", "doc")
    }
    docs = create_df(DOCUMENTS_SCHEMA, *rows).withColumns(extra_columns)
    folder = write_corpus(
        tmp_path,
        docs,
        *(
            (doc_id, int(doc_id in texts))
            for doc_id in [*texts, *low_quality]
            if doc_id % 4
        ),
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs, input_df = spark.read.parquet(str(tmp_path / name)), docs
        assert docs.dtypes == input_df.dtypes and set(
            row_multiset(docs, *extra_columns)
        ) == {("mine",) * len(extra_columns)}
        ids_by_stage[name] = sorted(
            (doc_id for (doc_id,) in row_multiset(docs, "doc_id").elements()), key=str
        )
    assert ids_by_stage["quality_classifier"] == sorted(
        [*texts, 200, 201, None, 2, 300, 301], key=str
    )
    assert ids_by_stage["line_dedup"] == sorted(
        [*texts, 201, None, 2, 300, 301], key=str
    )
    assert ids_by_stage["simhash_near_dedup"] == sorted([*texts, None, 300], key=str)
    assert set(ids_by_stage["mix_sources"]) < set(ids_by_stage["simhash_near_dedup"])
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    encoded_rows = corpus_pipeline.run(spark, folder).collect()
    assert (
        sorted((row.doc_id for row in encoded_rows), key=str)
        == ids_by_stage["mix_sources"]
    )
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids)
        for row in encoded_rows
    )
    resumed_rows = corpus_pipeline.resume(
        spark, folder, str(tmp_path / "work")
    ).collect()
    assert sorted(resumed_rows, key=str) == sorted(encoded_rows, key=str)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, create_df(DOCUMENTS_SCHEMA))
        ).collect()
        == []
    )
