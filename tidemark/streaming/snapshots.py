"""Mirror full snapshots that arrive across multiple micro-batches."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.errors import ConcurrentUpdate, OutOfOrderSnapshot
from tidemark.jobs.landing import prepare_source_rows
from tidemark.jobs.targets import Targets
from tidemark.operators.merge import deduplicate_with_count
from tidemark.runtime.folders import OwnedFolder, escape_glob
from tidemark.sinks.journal import Journal
from tidemark.sinks.versions import Operation
from tidemark.spec import TableSpec
from tidemark.streaming.deliveries import with_checkpoint


class SnapshotMirror:
    """Stage micro-batches until their snapshot is complete, then commit it as one version of a lake table.

    Snapshots must arrive in ascending order of snapshot number. A snapshot is complete when a later one starts, or
    when ``finish`` signals the end of the stream; until then, rows missing from it are not deleted. The table has one
    row per key, with ``copies`` (its source row count) and ``since_snapshot`` (the snapshot that last inserted it).
    """

    def __init__(
        self,
        stream: DataFrame,
        snapshot_column: str,
        spec: TableSpec,
        targets: Targets,
        source_types: Mapping[str, str] | None = None,
    ):
        self._stream = stream
        self._snapshot = snapshot_column
        self._spec = spec
        self._keys = list(spec.required_keys())
        self._targets = targets
        self._source_types = source_types or {}
        self._table = targets.lake.table(spec.name)
        self._state = targets.lake.state(spec.name)
        self._journal = Journal(self._state.child("held"), "held.json")
        self._own_deliveries: dict[str, OwnedFolder] = {}

    def writer(self) -> DataStreamWriter:
        return with_checkpoint(
            self._stream.writeStream.foreachBatch(self.receive),
            self._targets.lake,
            self._spec.name,
        )

    def receive(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch, unless it is a replay, and commit any snapshots that it completes."""
        if self._journal.last_number() != batch_id:
            self._hold(batch_df, batch_id)
        self._publish(list(self._held().items())[:-1])

    def finish(self) -> None:
        """Commit all pending snapshots, including the last one. Call this once the stream has ended."""
        self._publish(list(self._held().items()))

    def _hold(self, batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = OwnedFolder(self._state.child("deliveries"), f"batch{batch_id}")
        self._own_deliveries[staging_dir.name] = staging_dir
        observation = Observation()
        snapshot_numbers = F.to_json(F.collect_set(self._snapshot)).alias("numbers")
        null_count = F.count_if(F.col(self._snapshot).isNull()).alias("unnumbered")
        batch_df.observe(observation, snapshot_numbers, null_count).write.parquet(
            staging_dir.path, mode="append"
        )
        if observation.get["unnumbered"]:
            raise OutOfOrderSnapshot(
                f"{self._spec.name}: some rows belong to no extract"
            )
        pending = self._held()
        last_committed = self._last_published()
        for number in json.loads(observation.get["numbers"]):
            if last_committed is not None and number <= last_committed:
                raise OutOfOrderSnapshot(
                    f"{self._spec.name}: rows of extract {number} arrived after {last_committed}"
                )
            pending.setdefault(number, []).append(staging_dir.name)
        if not self._journal.claim(batch_id, json.dumps(sorted(pending.items()))):
            raise ConcurrentUpdate(f"another stream is loading {self._spec.name}")

    def _held(self) -> dict[int, list[str]]:
        """Return the staging directory names of each uncommitted snapshot, in ascending snapshot order."""
        batch_id = self._journal.last_number()
        last_committed = self._last_published()
        staged = [] if batch_id is None else json.loads(self._journal.read(batch_id))
        return {
            number: staging_dirs
            for number, staging_dirs in staged
            if last_committed is None or number > last_committed
        }

    def _last_published(self) -> int | None:
        version = self._table.current()
        return version.properties.get("snapshot_no") if version else None

    def _publish(self, snapshots: list[tuple[int, list[str]]]) -> None:
        for number, staging_dirs in snapshots:
            since_snapshot = F.lit(number).cast(
                self._stream.schema[self._snapshot].dataType
            )
            snapshot_df = self._extract(number, staging_dirs)
            with self._table.draft() as txn:
                if txn.base:
                    existing_df = txn.stored().select(*self._keys, "since_snapshot")
                    snapshot_df = snapshot_df.join(
                        existing_df.hint("merge"), self._keys, "left"
                    )
                    since_snapshot = F.coalesce("since_snapshot", since_snapshot)
                merged = txn.write(
                    snapshot_df.withColumn("since_snapshot", since_snapshot)
                )
                txn.publish(Operation.MIRROR, merged, snapshot_no=number)
        for name in set(self._own_deliveries).difference(*self._held().values()):
            self._own_deliveries.pop(name).remove()
        self._targets.update_warehouse(self._spec)

    def _extract(self, number: int, staging_dirs: list[str]) -> DataFrame:
        """Read a complete snapshot from staging, prepare its rows and deduplicate them by key."""
        lake = self._targets.lake
        paths = [
            escape_glob(self._state.child("deliveries").child(name).path)
            for name in staging_dirs
        ]
        raw_df = (
            lake.spark.read.schema(self._stream.schema)
            .parquet(*paths)
            .filter(F.col(self._snapshot) == number)
        )
        prepared_df = prepare_source_rows(
            raw_df.drop(self._snapshot),
            self._spec,
            self._source_types,
            self._targets.audit(),
        )
        return deduplicate_with_count(prepared_df, self._keys, "copies")
