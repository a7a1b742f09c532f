import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from tests.jobs.leads import SPEC, make_leads_source, stored
from tidemark import JdbcWarehouse, Mode, RetryPolicy, sync_table
from tidemark.runtime.folders import Folder
from tidemark.sinks.journal import Journal
from tidemark.sinks.lease import Lease


def test_lease_stays_exclusive_when_held_past_its_ttl(spark, tmp_path):
    events = []

    def hold_lease(name: str) -> None:
        with Lease(Folder(spark, str(tmp_path)), seconds=1.5, poll_seconds=0.02):
            events.append(name)
            time.sleep(2)
            events.append(name)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(hold_lease, "ab"))
    assert "".join(events) in ("aabb", "bbaa")


def test_lease_of_killed_job_expires(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    expires_at = time.time() + 0.5
    Journal(folder, "lease.txt").claim(1, f"{expires_at} killed\n")
    with Lease(folder, poll_seconds=0.02):
        assert time.time() >= expires_at


@pytest.mark.parametrize("failing_step", ["write_text", "read_text"])
def test_lease_survives_failed_renewal(spark, tmp_path, monkeypatch, failing_step):
    folder = Folder(spark, str(tmp_path))
    original_method = getattr(Folder, failing_step)
    journal = Journal(folder, "lease.txt")

    def read_lease_expiry() -> float:
        return float(journal.read(journal.last_number()).split()[0])

    def fail_once(*args) -> None:
        monkeypatch.setattr(Folder, failing_step, original_method)
        raise ConnectionError("the file system is away")

    with Lease(folder, seconds=2.0):
        monkeypatch.setattr(Folder, failing_step, fail_once)
        time.sleep(3.2)
        assert read_lease_expiry() > time.time()
    assert read_lease_expiry() == 0


def test_concurrent_sync_waits_while_staging_table_is_in_use(
    targets, database, monkeypatch
):
    targets = replace(
        targets, warehouse=JdbcWarehouse(database), retry=RetryPolicy(attempts=1)
    )
    sync_table(make_leads_source((1, "a", 1)), SPEC, targets)
    original_create_table = database.create_table
    futures = []

    with ThreadPoolExecutor(1) as pool:

        def stage_and_start_concurrent_sync(*args):
            original_create_table(*args)
            if not futures:
                futures.append(
                    pool.submit(
                        sync_table,
                        make_leads_source((2, "c", 3), (3, "c", 3)),
                        SPEC,
                        targets,
                        Mode.SNAPSHOT,
                    )
                )
                while (
                    targets.lake.table(SPEC.name).version().number < 3
                    and not futures[0].done()
                ):
                    time.sleep(0.05)
                time.sleep(1)
                assert (
                    not futures[0].done()
                    and targets.warehouse.count(SPEC.target_table) == 1
                )

        monkeypatch.setattr(database, "create_table", stage_and_start_concurrent_sync)
        assert (
            sync_table(make_leads_source((2, "b", 2)), SPEC, targets).warehouse.inserted
            == 1
        )
        assert futures[0].result().warehouse.deleted == 1
    assert stored(targets) == {2: "c", 3: "c"}
