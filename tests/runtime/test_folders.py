from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import assert_rows_equal, create_df
from tidemark.runtime.database import EmbeddedDatabase
from tidemark.runtime.folders import (
    SHARED_FOLDER_SETTING,
    Folder,
    OwnedFolder,
    encode_folder_name,
    materialize,
    create_scratch_folder,
)

# Stub for a cluster session with no shared folder configured.
CLUSTER_SESSION = SimpleNamespace(
    conf={"spark.master": "yarn"},
    sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
)


def test_distinct_table_names_map_to_distinct_child_folders(spark, tmp_path):
    names = ["", ".", "..", "../up", "a/b", "a%2Fb", "a:b", "odd [names]*", "%"]
    parent = Folder(spark, str(tmp_path))
    for name in names:
        parent.child(encode_folder_name(name)).create()
    assert len(list(tmp_path.iterdir())) == len(names)


@pytest.mark.parametrize("name", ["..", "a/b", ""])
def test_child_rejects_invalid_path_segments(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Folder(spark, str(tmp_path)).child(name)


def test_listing_does_not_expand_globs(spark, tmp_path):
    Folder(spark, str(tmp_path / "ab")).write_text("other", "")
    folder = Folder(spark, str(tmp_path / "a*"))
    folder.write_text("own", "é")
    assert folder.names() == ["own"]
    assert folder.read_text("own") == "é"


def test_removing_owned_folder_preserves_siblings(spark, tmp_path):
    (tmp_path / "neighbour").mkdir()
    owned_folder = OwnedFolder(Folder(spark, str(tmp_path)), "write")
    owned_folder.write_text("file", "text")
    owned_folder.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(create_df("id int", [1], [None]), "step")
    assert_rows_equal(df, [1], [None])
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    assert df.inputFiles() and all(
        file.startswith(shared_uri) for file in df.inputFiles()
    )


def test_cluster_session_rejects_local_scratch_folder_and_embedded_database():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(CLUSTER_SESSION, "step")
    with pytest.raises(ValueError, match="embedded"):
        EmbeddedDatabase(CLUSTER_SESSION)
