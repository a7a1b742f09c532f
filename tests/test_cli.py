"""End-to-end CLI tests that sync a source database to a lake and a warehouse schema."""

from datetime import timedelta

import pytest

from tests.helpers import day_of_2024, create_df
from tests.jobs.leads import stored, watermark
from tidemark import ParquetSource, ParquetWarehouse, TableSpec
from tidemark.cli import main
from tidemark.settings import load_settings

SETTINGS = """
[source]
url = "{url}"
options_from_env = {{ user = "SOURCE_USER" }}

[lake]
root = "{folder}/lake"
source_system = "crm"

[warehouse]
url = "{url}"

[retry]
first_wait_seconds = 0

[tables.leads]
key_column = "lead_key"
target_table = "stg_leads"
business_keys = ["id"]
"""

SCHEMA = (
    "id int, status string, created timestamp_ntz, etl_last_update_date timestamp_ntz"
)


class Deployment:
    def __init__(self, database, folder, capsys):
        self._database, self._capsys = database, capsys
        self._path = folder / "sync.toml"
        self._path.write_text(SETTINGS.format(url=database.url, folder=folder))
        self.targets = load_settings(database.spark, str(self._path)).targets

    def run(self, command: str, *args: object, exit_code: int = 0) -> str:
        assert main([command, str(self._path), *map(str, args)]) == exit_code
        return self._capsys.readouterr().out

    def change_source(self, statement: str) -> None:
        with self._database.transaction() as transaction:
            transaction.execute(statement)


@pytest.fixture
def deployment(database, tmp_path, capsys, monkeypatch) -> Deployment:
    # Dummy credentials for the test.
    monkeypatch.setenv("SOURCE_USER", "reader")
    database.create_table(
        "DBO.leads",
        create_df(
            SCHEMA,
            (1, "a", day_of_2024(1), day_of_2024(1)),
            (2, "a", day_of_2024(40), day_of_2024(40)),
        ),
    )
    return Deployment(database, tmp_path, capsys)


def test_incremental_runs_pick_up_source_changes(deployment):
    assert "overwrite" in deployment.run("plan")
    assert "loaded" in deployment.run("run")
    deployment.change_source(
        f"""INSERT INTO DBO."leads" VALUES (3, 'new', NULL, '{day_of_2024(50)}')"""
    )
    assert "upsert" in deployment.run("sync", "leads")
    assert stored(deployment.targets) == {1: "a", 2: "a", 3: "new"}
    assert set(stored(deployment.targets, "edw_external_source_system").values()) == {
        "crm"
    }
    assert "status" in deployment.run("profile", "leads")


def test_data_drift_is_detected_and_repaired(deployment):
    deployment.run("backfill", "leads", "created")
    deployment.change_source('DELETE FROM DBO."leads" WHERE "id" = 2')
    deployment.change_source(
        """UPDATE DBO."leads" SET "status" = 'edited by a script'"""
    )
    deployment.run("verify", "leads", exit_code=1)
    deployment.run("sweep", "leads")
    deployment.run("resync", "leads", "created", "2024-01-01", "2024-02-01")
    deployment.run("verify", "leads")


def test_schema_drift_fails_until_accepted(deployment):
    deployment.run("drift")
    deployment.change_source('ALTER TABLE DBO."leads" ADD SCORE INT')
    assert "SCORE" in deployment.run("drift", exit_code=1)
    deployment.run("drift", "--accept")
    deployment.run("drift")


def test_versions_can_be_listed_restored_compacted_and_expired(deployment):
    deployment.run("sync", "leads", "--until", "2024-01-31")
    deployment.run("run", "--mode", "historical")
    deployment.run("restore", "leads", 1)
    assert stored(deployment.targets) == {1: "a"}
    deployment.run("compact", "leads", "--everything", "--cluster-by", "created")
    history = deployment.run("history", "leads")
    assert [line.split()[1] for line in history.splitlines()] == [
        "load",
        "load",
        "restore",
        "compact",
    ]
    assert len(deployment.run("expire", "leads", 1).splitlines()) == 2
    deployment.run("restore", "leads", 2, exit_code=1)


def test_verify_fails_on_duplicate_warehouse_row(deployment):
    deployment.run("run")
    deployment.change_source(
        'INSERT INTO APP."stg_leads" SELECT * FROM APP."stg_leads" WHERE "id" = 1'
    )
    assert "false" in deployment.run("verify", "leads", exit_code=1)


def test_adopt_uses_legacy_job_watermarks(deployment, tmp_path):
    (tmp_path / "mark_leads.txt").write_text(f"{day_of_2024(5)}\n")
    deployment.run("adopt", tmp_path, "--file-name", "mark_{table}.txt")
    assert stored(deployment.targets) == {1: "a"} and watermark(
        deployment.targets
    ) == day_of_2024(5)


def test_table_failure_fails_command_after_other_tables_load(deployment):
    deployment.change_source('CREATE TABLE DBO.CLASHING ("a b" INT, "a-b" INT)')
    assert "name_clash" in deployment.run("run", exit_code=1)
    assert len(stored(deployment.targets)) == 2
    deployment.run("sync", "no_such_table", exit_code=1)


def make_folder_settings(spark, folder, extra_lines: str):
    path = folder / "sync.toml"
    path.write_text(
        f'source.folder = "{folder}"\nlake.root = "{folder}"\n{extra_lines}'
    )
    return load_settings(spark, str(path))


def test_source_and_warehouse_can_be_parquet_folders(spark, tmp_path):
    settings = make_folder_settings(
        spark,
        tmp_path,
        f'warehouse.folder = "{tmp_path}"\ntables.a.overlap_hours = 1.5',
    )
    assert isinstance(settings.source, ParquetSource) and isinstance(
        settings.targets.warehouse, ParquetWarehouse
    )
    assert settings.spec("a").overlap == timedelta(minutes=90) and settings.spec(
        "b"
    ) == TableSpec("b")


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("tabels.a.is_excluded = true", "tabels"),
        ("tables.a.is_exluded = true", "is_exluded"),
        ("tables.a.allow_empty = 'false'", "allow_empty"),
        ("tables.a.business_keys = 'id'", "business_keys"),
        ("tables.a.max_delete_share = 50", "max_delete_share"),
        ("tables.a.protect_newer = true", "version_order"),
        (
            "tables = { a.target_table = 'same', b.target_table = 'same' }",
            "overwrite each other",
        ),
        ("tables.a.is_feed = true", "business_keys"),
        (
            "warehouse = { url = 'jdbc:none:', options_from_env = { password = 'NEVER_SET' } }",
            "NEVER_SET",
        ),
    ],
)
def test_invalid_settings_fail_before_command_runs(spark, tmp_path, line, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_folder_settings(spark, tmp_path, line)
    assert main(["run", str(tmp_path / "sync.toml")]) == 2
