"""Query a published lake table by its catalog name with plain Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.audit import Audit
from tidemark.jobs.landing import prepare_source_rows
from tidemark.jobs.maintenance import restore
from tidemark.jobs.repair import sweep_table
from tidemark.jobs.targets import Targets
from tidemark.plans.lead_db import (
    JULY_RUN,
    LEADS_BY_COMMIT,
    SOURCE_TYPES,
    new_lake,
    new_table_name,
    read_tables,
    seed,
    make_source,
)
from tidemark.plans.lead_db_sql import (
    CHECKSUM_SQL,
    MIRROR_FROM_CHANGES_SQL,
    KEYED_LEAD_SQL,
)
from tidemark.runtime.frames import union_all
from tidemark.sinks import lake_edits

ANALYST_SQL = """
SELECT '{phase}' AS phase, lead_status, count(*) AS lake_rows,
       sum(CAST(conv(substring(row_key, 1, 6), 16, 10) AS BIGINT)) AS key_checksum
FROM {database}.lead_intake GROUP BY lead_status
"""


def read_lake_by_plain_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, upsert, sweep and restore the lead table, querying totals by status after each phase.

    The analyst query references the table only by its catalog name.
    """
    prior_df, changes, current_df = read_tables(
        spark, data_dir, "lead_intake_prior", "lead_intake_changes", "lead_intake"
    )
    database = new_table_name("raw")
    spec = LEADS_BY_COMMIT
    targets = Targets(new_lake(spark, database))
    phase_totals = []

    def record_totals(phase: str) -> None:
        phase_totals.append(
            spark.sql(ANALYST_SQL.format(phase=phase, database=database))
        )

    seed(targets, spec, prior_df)
    record_totals("loaded")
    with targets.lake.table(spec.name).draft() as draft:
        lake_edits.upsert(
            draft,
            prepare_source_rows(changes, spec, SOURCE_TYPES, Audit(JULY_RUN)),
            spec.merge_rule,
        )
    record_totals("upserted")
    sweep_table(make_source(spec, current_df), spec, targets)
    record_totals("swept")
    restore(targets, spec, draft.base.number)
    record_totals("restored")
    return union_all(phase_totals)


STATUS_TOTALS_BY_PHASE_SQL = " UNION ALL ".join(
    f"""SELECT '{phase}' AS phase, lead_status, count(*) AS lake_rows, {CHECKSUM_SQL} AS key_checksum
        FROM (SELECT {KEYED_LEAD_SQL} FROM {leads}) GROUP BY lead_status"""
    for phase, leads in [
        ("loaded", "lead_intake_prior"),
        ("upserted", f"({MIRROR_FROM_CHANGES_SQL})"),
        ("swept", f"({MIRROR_FROM_CHANGES_SQL}) SEMI JOIN lead_intake USING (lead_id)"),
        ("restored", "lead_intake_prior"),
    ]
)
