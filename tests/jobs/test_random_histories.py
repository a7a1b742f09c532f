"""Check random sequences of source changes and jobs against a dictionary model of the target table."""

import random
from dataclasses import replace

import pytest

from tests.helpers import day_of_2024
from tests.jobs.leads import SPEC, make_leads_source, stored, watermark
from tidemark import Mode, restore, sweep_table, sync_table
from tidemark.sinks import upkeep

STEPS = [
    *[Mode.INCREMENTAL] * 4,
    Mode.SNAPSHOT,
    Mode.SNAPSHOT,
    Mode.HISTORICAL,
    "sweep",
    "sweep",
    "compact",
    "restore",
]


@pytest.mark.parametrize("seed", [1, 2])
def test_lake_and_warehouse_match_reference_model(both_targets, seed):
    rng = random.Random(seed)
    table = both_targets.lake.table(SPEC.name)
    spec = replace(SPEC, changed_only=bool(seed % 2))
    lake_only = replace(both_targets, warehouse=None)
    source = {key: (key, "first", 1) for key in range(8)}
    sync_table(make_leads_source(*source.values()), spec, both_targets)
    expected, watermark_day = dict(source), 1
    states = {1: (expected, watermark_day)}

    for day, step in enumerate(rng.sample(STEPS, len(STEPS)), 2):
        del source[rng.choice(list(source))]
        source |= {
            key: (key, rng.choice([None, "", str(day)]), day)
            for key in rng.sample(range(12), 2)
        }
        targets = rng.choice([both_targets, lake_only])
        if step == "sweep":
            sweep_table(make_leads_source(*source.values()), spec, targets)
            expected = {key: row for key, row in expected.items() if key in source}
        elif step == "compact":
            with table.draft() as draft:
                upkeep.compact(draft, spec.keys)
            targets.update_warehouse(spec)
        elif step == "restore":
            version_number, (expected, watermark_day) = rng.choice(list(states.items()))
            restore(targets, spec, version_number)
        else:
            sync_table(make_leads_source(*source.values()), spec, targets, step)
            upserts = {
                key: row for key, row in source.items() if row[2] > watermark_day
            }
            expected, watermark_day = (
                expected | upserts if step == Mode.INCREMENTAL else dict(source)
            ), day
        states[table.version().number] = expected, watermark_day
        assert stored(targets) == {
            key: status for key, status, _ in expected.values()
        }, f"after {step} on day {day}"
        assert watermark(targets) == day_of_2024(watermark_day)
