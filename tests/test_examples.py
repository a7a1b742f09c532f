"""Smoke tests for the examples referenced in the README."""

import re
from pathlib import Path

from examples import first_sync
from tidemark.settings import load_settings


def test_first_sync_example_reads_incrementally_on_second_run(tmp_path, capsys):
    first_sync.main(str(tmp_path))
    assert "upsert: read 2 rows, watermark 2024-06-04" in capsys.readouterr().out


def test_example_settings_are_valid(spark, tmp_path, monkeypatch):
    toml_text = Path(first_sync.__file__).with_name("sync.toml").read_text()
    for env_var in re.findall(r'"([A-Z]+_[A-Z]+)"', toml_text):
        # Dummy credentials, never used to open a connection.
        monkeypatch.setenv(env_var, "made-up")
    (tmp_path / "sync.toml").write_text(toml_text.replace("hdfs://", str(tmp_path)))
    assert load_settings(spark, str(tmp_path / "sync.toml")).spec(
        "lead_intake"
    ).keys == ("lead_id",)
