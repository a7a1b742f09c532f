"""Shuffle messages for aggregating counts across a host's shards.

Counts are keyed by 64-bit hashes and sent in ascending hash order. Each reducer owns an equal range of the hash space
and responds in request order, so responses do not need to include the hashes.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

MESSAGE_SCHEMA = (
    StructType()
    .add("host", StringType())
    .add("shard", LongType())
    .add("sender", LongType())
    .add("topic", LongType())
    .add("body", BinaryType())
)

# Topics below MARKS carry shard state; the rest are reducer requests. Each set of slot counts has its own topic.
PLACES, SHARING, MARKS, COPIES, SUBSTRINGS, TALLIES = range(6)

# Using fewer reducers than shards packs more hashes into each row.
SHARDS_PER_REDUCER = 4

# A short hash is a hash's quantized position in its reducer's range. Equal hashes have equal short hashes.
SHORT_HASH_DTYPE = np.dtype([("low", "<u2"), ("high", "u1")])
SHORT_HASH_BITS = 8 * SHORT_HASH_DTYPE.itemsize
COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
TOTAL_DTYPE = np.dtype([("total", "<i8"), ("is_first", "?")])


@dataclass(frozen=True)
class ShardSender:
    """Message builder for one of a host's ``shards``."""

    host: str
    shard: int
    shards: int

    def note(self, topic: int, body: bytes) -> pa.Table:
        """Build a state message that is returned to this shard unchanged."""
        return _rows(self.host, [self.shard], self.shard, topic, [body])

    def marks(self, keys: np.ndarray) -> pa.Table:
        """Build requests that check which hashes may also occur in another shard."""
        short_hashes = self._marks_of(keys)
        short_hashes = short_hashes[np.diff(short_hashes, prepend=-1) != 0]
        records = np.rec.fromarrays(
            [short_hashes & 0xFFFF, short_hashes >> 16 & 0xFF], SHORT_HASH_DTYPE
        )
        return _build_messages(
            self.host, short_hashes >> SHORT_HASH_BITS, self.shard, MARKS, records
        )

    def may_be_shared(self, group: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Read the response to ``marks`` for the same hashes. Where false, the shard's count is the host total."""
        _, responses = _read_received_records(group, MARKS, np.dtype(bool))
        return responses[np.cumsum(np.diff(self._marks_of(keys), prepend=-1) != 0) - 1]

    def counts(self, topic: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build messages that send this shard's counts and request the host total for each hash."""
        records = np.rec.fromarrays([keys, counts], COUNT_DTYPE)
        return _build_messages(
            self.host,
            self._marks_of(keys) >> SHORT_HASH_BITS,
            self.shard,
            topic,
            records,
        )

    def _marks_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's short hash, with its reducer id in the higher bits."""
        num_buckets = ceil(self.shards / SHARDS_PER_REDUCER) << SHORT_HASH_BITS
        return (keys // np.uint64(2**64 // num_buckets + 1)).astype(np.int64)


def read_shard_state(group: pa.Table, topic: int) -> bytes:
    (body,) = group["body"].filter(pc.equal(group["topic"], topic)).to_pylist()
    return body


def read_totals(group: pa.Table, topic: int) -> np.ndarray:
    """Return the host ``total`` for each hash the shard sent, and whether this is the first shard that contains it."""
    return _read_received_records(group, topic, TOTAL_DTYPE)[1]


def answer(group: pa.Table) -> pa.Table:
    """Respond to all requests sent to one reducer, passing shard state messages through unchanged."""
    host = group["host"][0].as_py()
    reducer_id = group["shard"][0].as_py()
    messages = [
        group.filter(pc.less(group["topic"], MARKS)).cast(
            to_arrow_schema(MESSAGE_SCHEMA)
        )
    ]
    for topic in pc.unique(group["topic"]).to_pylist():
        if topic >= MARKS:
            dtype, handler = (
                (SHORT_HASH_DTYPE, _flag_duplicate_hashes)
                if topic == MARKS
                else (COUNT_DTYPE, _aggregate_counts)
            )
            senders, records = _read_received_records(group, topic, dtype)
            messages.append(
                _build_messages(host, senders, reducer_id, topic, handler(records))
            )
    return pa.concat_tables(messages)


def _flag_duplicate_hashes(records: np.ndarray) -> np.ndarray:
    short_hashes = records["high"].astype(np.int32) << 16 | records["low"]
    sorted_hashes = np.sort(short_hashes)
    return np.isin(
        short_hashes, sorted_hashes[1:][np.diff(sorted_hashes) == 0], kind="table"
    )


def _aggregate_counts(records: np.ndarray) -> np.ndarray:
    _, first_indices, inverse = np.unique(
        records["key"], return_index=True, return_inverse=True
    )
    totals = np.bincount(inverse, records["count"])[inverse]
    return np.rec.fromarrays(
        [totals, first_indices[inverse] == np.arange(len(inverse))], TOTAL_DTYPE
    )


def _build_messages(
    host: str, recipients: np.ndarray, sender: int, topic: int, records: np.ndarray
) -> pa.Table:
    """Serialize the records into one message per recipient. Each recipient's records must be contiguous."""
    starts = np.flatnonzero(np.diff(recipients, prepend=-1))
    offsets = np.append(starts, len(records)) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    bodies = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return _rows(host, recipients[starts], sender, topic, bodies)


def _rows(
    host: str,
    recipients: np.ndarray | list[int],
    sender: int,
    topic: int,
    bodies: pa.Array | list,
) -> pa.Table:
    hosts, senders, topics = (
        pa.repeat(value, len(bodies)) for value in (host, sender, topic)
    )
    return pa.table(
        [hosts, recipients, senders, topics, bodies], MESSAGE_SCHEMA.names
    ).cast(to_arrow_schema(MESSAGE_SCHEMA))


def _read_received_records(
    group: pa.Table, topic: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a topic's messages into parallel arrays of senders and records, ordered by sender."""
    messages = group.filter(pc.equal(group["topic"], topic)).sort_by("sender")
    senders = np.repeat(
        messages["sender"].to_numpy(),
        pc.binary_length(messages["body"]).to_numpy() // dtype.itemsize,
    )
    return senders, np.frombuffer(b"".join(messages["body"].to_numpy()), dtype)
