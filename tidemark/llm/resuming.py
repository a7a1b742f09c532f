"""Run pipeline stages with checkpoints so that a later Spark application can resume an interrupted run."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.runtime.folders import Folder, OwnedFolder, escape_glob
from tidemark.sinks.journal import Journal

log = logging.getLogger(__name__)

# A stage takes the Spark session, the previous stage's output documents, and the corpus directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def resume_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    corpus_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Run the stages that have no checkpoint in ``checkpoint_dir`` yet, and return the last stage's output.

    Each output is saved there as a table, and is committed once the ``done`` journal records its name and row count.
    Raises ValueError if the checkpoints belong to another corpus or to different stages. Changes to the corpus files
    or to a stage's settings are not detected, so use a new directory after changing either.
    """
    spark = docs.sparkSession
    checkpoint_root = Folder(spark, checkpoint_dir)
    journal = Journal(checkpoint_root.child("done"), "stage.json")
    for step, (name, stage) in enumerate(stages, 1):
        description = f"{name} of {Folder(spark, corpus_dir).uri}"
        if not journal.has(step):
            table = _write_checkpoint(
                stage(spark, docs, corpus_dir), checkpoint_root, f"{step}-{name}"
            )
            journal.claim(
                step,
                json.dumps(
                    {
                        "purpose": description,
                        "table": table.name,
                        "rows": _read(table).count(),
                    }
                ),
            )
        record = json.loads(journal.read(step))
        if record["purpose"] != description:
            raise ValueError(
                f"step {step} in {checkpoint_root.path} is {record['purpose']}, not {description}"
            )
        log.info("%s has %d rows", description, record["rows"])
        docs = _read(checkpoint_root.child(record["table"]))
    return docs


def _write_checkpoint(df: DataFrame, checkpoint_root: Folder, prefix: str) -> Folder:
    """Write to a uniquely named directory so that partial output from a killed run is never read or overwritten."""
    table = OwnedFolder(checkpoint_root, prefix)
    try:
        df.write.parquet(table.path, mode="append", compression="zstd")
    except Exception:
        table.remove()
        raise
    return table


def _read(table: Folder) -> DataFrame:
    return table.spark.read.parquet(escape_glob(table.path))
