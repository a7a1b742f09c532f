from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.texts import create_documents_df
from tidemark.llm.resuming import resume_stages


def shout(spark, docs, corpus):
    return docs.withColumn("text", F.upper("text"))


def keep_odd(spark, docs, corpus):
    return docs.filter("doc_id % 2 = 1")


def fail(spark, docs, corpus):
    return docs.withColumn("text", F.raise_error("the disk is full").cast("string"))


def test_resume_skips_completed_stages(tmp_path):
    docs = create_documents_df((1, "a"), (2, "b"), (3, None))
    first_stage = Mock(side_effect=shout)
    work_dir = tmp_path / "work[1]"
    with pytest.raises(Exception, match="the disk is full"):
        resume_stages(
            [("shout", first_stage), ("thin", fail)], docs, "/corpus", str(work_dir)
        )
    assert_rows_equal(
        resume_stages(
            [("shout", first_stage), ("thin", keep_odd)], docs, "/corpus", str(work_dir)
        ),
        (1, "A"),
        (3, None),
    )
    assert first_stage.call_count == 1


@pytest.mark.parametrize(
    ("name", "corpus"), [("whisper", "/corpus"), ("shout", "/other")]
)
def test_rejects_checkpoints_from_different_stages_or_corpus(tmp_path, name, corpus):
    empty_df = resume_stages(
        [("shout", shout)], create_documents_df(), "/corpus", str(tmp_path)
    )
    assert empty_df.collect() == [] and empty_df.columns == ["doc_id", "text"]
    with pytest.raises(ValueError, match="shout of file:/corpus"):
        resume_stages([(name, shout)], create_documents_df(), corpus, str(tmp_path))
