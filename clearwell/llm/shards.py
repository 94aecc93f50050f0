"""Shuffle one record per word of a corpus without the overhead of one Spark row per word.

Each task packs all its records for a shard into a single row of column buffers. Spark groups those
rows by shard, and the receiving task decodes them back into arrays. With very many shards, each row
would hold only a record or two, so records are instead routed through an intermediate relay. This
limits each task's fan-out to the square root of the number of shards.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import isqrt
from types import SimpleNamespace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, posexplode, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clearwell.functions.arrays import mix64, offsets, find_run_starts
from clearwell.llm.words import iter_chunks, limit_arrow_batch_size
from clearwell.session import get_shuffle_partitions

SCHEMA = "kind string, shard long, buffers array<binary>, sums array<double>"

# Integers are encoded in two bytes. This code marks a value stored in full in a second buffer.
WIDE_VALUE_SENTINEL = 0xFFFF

# Maximum number of shards that a task sends to directly, without relays.
DIRECT_SHARDS = 20_000

Records = SimpleNamespace


class ScatterRecordType:
    """A record type that tasks scatter across shards, defined by its column dtypes."""

    def __init__(self, kind: str, **dtypes: type) -> None:
        self.kind, self._types = kind, dtypes

    def send(self, shard_ids: np.ndarray, **columns: np.ndarray | int) -> "Parcel":
        """Pair records with their destination shard or block ids. A column may be a scalar."""
        return Parcel(self, shard_ids, columns)

    def addressed(self) -> Self:
        """Return this record type with an added ``target`` column for routing through a relay."""
        return type(self)(self.kind, **self._types, target=np.int64)

    def pack(
        self, shard_ids: np.ndarray, **columns: np.ndarray | int
    ) -> pa.RecordBatch:
        """Serialize records into one row per destination shard."""
        downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
        order = np.argsort(downcast_ids, kind="stable")
        bounds = np.append(find_run_starts(downcast_ids[order]), len(order))
        buffers = []
        for name, dtype in self._types.items():
            values = np.broadcast_to(np.asarray(columns[name], dtype), order.shape)[
                order
            ]
            buffers += _encode_buffers(values, bounds)
        return _rows(self.kind, shard_ids[order[bounds[:-1]]], buffers)

    def unpack(self, rows: pa.Table) -> Records:
        """Deserialize the records of this type from a shard's rows. Order is not guaranteed."""
        packed = rows["buffers"].filter(pc.equal(rows["kind"], self.kind))
        columns = (pc.list_element(packed, i) for i in range(2 * len(self._types)))
        return _records(
            self._types, (b"".join(column.to_numpy()) for column in columns)
        )


class SingleShardRecordType:
    """A type of record set that one task writes for one shard. Its columns may differ in length."""

    def __init__(self, kind: str, **dtypes: type) -> None:
        self.kind, self._types = kind, dtypes

    def pack(self, shard: int, **columns: np.ndarray) -> pa.RecordBatch:
        buffers = []
        for name, dtype in self._types.items():
            values = np.ascontiguousarray(columns[name], dtype)
            for buffer in _encode_buffers(values, np.array([0, len(values)])):
                buffers.append(pa.array([zstandard.compress(buffer[0].as_py(), 1)]))
        return _rows(self.kind, np.array([shard]), buffers)

    def unpack(self, rows: pa.Table) -> list[Records]:
        """Deserialize each record set of this type from a shard's rows."""
        packed = rows["buffers"].filter(pc.equal(rows["kind"], self.kind)).to_pylist()
        return [_records(self._types, map(zstandard.decompress, row)) for row in packed]


class Parcel(NamedTuple):
    kind: ScatterRecordType
    shards: np.ndarray
    columns: dict[str, np.ndarray | int]


Rows = Iterable[pa.RecordBatch | Parcel]


def tally(*values: float) -> pa.RecordBatch:
    """Build a row of partial sums for ``totals`` to aggregate."""
    row = _rows("tally", np.array([0]), [pa.array([b""])])
    return row.set_column(3, "sums", pa.array([np.array(values, float)]))


def totals(rows: DataFrame) -> np.ndarray:
    """Return the element-wise sum of all tally rows, or an empty array if there are none."""
    sums = (
        rows.where("kind = 'tally'")
        .select(posexplode("sums"))
        .groupBy("pos")
        .sum("col")
    )
    return np.array([total for _, total in sorted(sums.collect())])


def filter_by_kind(
    rows: DataFrame, *kinds: ScatterRecordType | SingleShardRecordType
) -> DataFrame:
    return rows.where(col("kind").isin([kind.kind for kind in kinds]))


def hash_to_shard(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (
        ((mix64(keys) >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
    ).astype(np.int64)


def map_blocks(
    documents: DataFrame, n_shards: int, step: Callable[..., Rows]
) -> DataFrame:
    """Split documents into blocks of bounded size and run ``step(block_id, block)`` on each.

    Responses are routed back by block id. Partitions are sorted first, so that a retried task
    produces identical blocks.
    """
    limit_arrow_batch_size(documents)
    grid_size = _relays_per_side(n_shards)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        )
        for block_id, block in enumerate(
            blocks, (TaskContext.get().partitionId() + 1) << 32
        ):
            yield from _pack_results(step(block_id, block), block_id, grid_size)

    return documents.sortWithinPartitions(*documents.columns).mapInArrow(
        process_partition, SCHEMA
    )


def by_shard(
    rows: DataFrame,
    n_shards: int,
    step: Callable[..., Rows],
    input_kinds: Sequence[ScatterRecordType | SingleShardRecordType],
    schema: str = SCHEMA,
) -> DataFrame:
    """Run ``step(shard, *records)`` on every shard or block that has rows of ``input_kinds``.

    Rows of any other kind pass through unchanged.
    """
    grid_size = _relays_per_side(n_shards)
    scatter_kinds = [
        kind for kind in input_kinds if isinstance(kind, ScatterRecordType)
    ]

    def forward_records(_relay: int, *inputs: Records) -> Iterator[pa.RecordBatch]:
        return (
            kind.pack(records.target, **vars(records))
            for kind, records in zip(scatter_kinds, inputs)
        )

    def process_shard(
        shard: int, *inputs: Records | list[Records]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_results(step(shard, *inputs), shard, grid_size)

    if grid_size and scatter_kinds:
        rows = _apply_per_shard(
            rows,
            n_shards,
            forward_records,
            [kind.addressed() for kind in scatter_kinds],
            SCHEMA,
        )
    return _apply_per_shard(rows, n_shards, process_shard, input_kinds, schema)


def _relays_per_side(n_shards: int) -> int:
    """Return the relay grid's side length (row by target, column by sender), or 0 for no relays."""
    return isqrt(n_shards) if n_shards > DIRECT_SHARDS else 0


def _pack_results(
    results: Rows, sender: int, grid_size: int
) -> Iterator[pa.RecordBatch]:
    for result in results:
        if isinstance(result, pa.RecordBatch):
            yield result
        elif grid_size:
            relays = hash_to_shard(
                result.shards, grid_size
            ) * grid_size + hash_to_shard(np.array([sender]), grid_size)
            yield result.kind.addressed().pack(
                relays, target=result.shards, **result.columns
            )
        else:
            yield result.kind.pack(result.shards, **result.columns)


def _apply_per_shard(
    rows: DataFrame,
    n_shards: int,
    step: Callable,
    input_kinds: Sequence[ScatterRecordType | SingleShardRecordType],
    schema: str,
) -> DataFrame:
    kind_names = pa.array([kind.kind for kind in input_kinds])
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        passthrough = table.drop("task").filter(
            pc.invert(pc.is_in(table["kind"], kind_names))
        )
        results = passthrough.to_batches() if passthrough.num_rows else []
        if passthrough.num_rows < table.num_rows:
            results += step(
                key[-1].as_py(), *(kind.unpack(table) for kind in input_kinds)
            )
            pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    # Assign shards to tasks round-robin, since hash partitioning would skew the load.
    n_tasks = min(n_shards, 2 * get_shuffle_partitions(rows))
    shard = col("shard")
    task = pmod(when(shard < n_shards, shard).otherwise(xxhash64(shard)), n_tasks)
    partitioned = rows.withColumn("task", task.cast("int")).repartitionById(
        n_tasks, "task"
    )
    return partitioned.groupBy("task", "shard").applyInArrow(process_group, schema)


def _encode_buffers(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Encode a column as two-byte codes and wide values, each split at the given record offsets."""
    if values.dtype.kind == "f":
        return [
            _slice_to_binary(values[:0], bounds * 0),
            _slice_to_binary(values, bounds),
        ]
    codes = np.minimum(values.view(np.uint64), WIDE_VALUE_SENTINEL).astype(np.uint16)
    wide_idx = np.flatnonzero(codes == WIDE_VALUE_SENTINEL)
    return [
        _slice_to_binary(codes, bounds),
        _slice_to_binary(values[wide_idx], np.searchsorted(wide_idx, bounds)),
    ]


def _slice_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _records(dtypes: dict[str, type], buffers: Iterator[bytes]) -> Records:
    columns = {}
    for (name, dtype), codes, wide_values in zip(dtypes.items(), buffers, buffers):
        if np.dtype(dtype).kind == "f":
            columns[name] = np.frombuffer(wide_values, dtype)
        else:
            columns[name] = values = np.frombuffer(codes, np.uint16).astype(dtype)
            values[values == WIDE_VALUE_SENTINEL] = np.frombuffer(wide_values, dtype)
    return Records(**columns)


def _rows(kind: str, shard_ids: np.ndarray, buffers: list[pa.Array]) -> pa.RecordBatch:
    n_rows, n_buffers = len(shard_ids), len(buffers)
    row_major_idx = np.arange(n_rows * n_buffers).reshape(n_buffers, n_rows).T.ravel()
    values = pa.concat_arrays(buffers).take(row_major_idx)
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, n_rows),
            "shard": shard_ids.astype(np.int64),
            "buffers": pa.ListArray.from_arrays(
                offsets(np.full(n_rows, n_buffers)), values
            ),
            "sums": pa.nulls(n_rows, pa.list_(pa.float64())),
        }
    )
