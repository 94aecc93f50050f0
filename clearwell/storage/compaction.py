"""Compact tables fragmented by appends and merges, without changing their data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, xxhash64

from clearwell.operators.joins import join_skewed
from clearwell.storage.warehouse import Snapshot, Warehouse

TARGET_FILE_BYTES = 256 << 20

_log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when compaction changes a table's row count. The rewrite is not committed."""


@dataclass(frozen=True)
class TableStats:
    n_files: int
    n_bytes: int
    n_rows: int

    def __str__(self) -> str:
        return (
            f"{self.n_rows} rows in {self.n_files} files of {self.n_bytes} bytes in all"
        )


def compact(
    warehouse: Warehouse,
    name: str,
    together: Sequence[str],
    then_by: Sequence[str] = (),
    target_bytes: int = TARGET_FILE_BYTES,
) -> tuple[TableStats, TableStats]:
    """Rewrite a table into sorted files of about ``target_bytes``; return stats before and after.

    Rows with the same clustering key (``together``) share a file, unless they would fill over half
    of one. Merges are applied, so later reads need no join, and filters on the leading columns skip
    most files. Does nothing if the table is unchanged since a compaction with the same settings.
    """
    layout = f"{','.join(together)};{','.join(then_by)};{target_bytes}"
    with warehouse.transaction() as txn:
        before = get_table_stats(txn, name)
        layers = txn.stored(name).layers
        if not before.n_files or [layer.layout for layer in layers] == [layout]:
            return before, before
        n_files = ceil(before.n_bytes / target_bytes)
        clustered = _clustered(
            txn.with_lineage(name), together, then_by, n_files, before.n_rows
        )
        layers.clear()
        txn.append(name, clustered)
        layers[0].layout = layout
        after = get_table_stats(txn, name)
        if after.n_rows != before.n_rows:
            raise RowCountError(f"{name} had {before}, but its copy has {after}")
    _log.info("%s: had %s; has %s", name, before, after)
    return before, after


def get_table_stats(snapshot: Snapshot, name: str) -> TableStats:
    n_files, n_bytes = snapshot.files(name).agg(count("*"), F.sum("file_size")).first()
    return TableStats(n_files, n_bytes or 0, snapshot.table(name).count())


def _clustered(
    rows: DataFrame,
    together: Sequence[str],
    then_by: Sequence[str],
    n_files: int,
    n_rows: int,
) -> DataFrame:
    hashed = rows.withColumn("_group", xxhash64(*together))
    group_sizes = hashed.groupBy("_group").agg(count("*").alias("_size"))
    large_groups = group_sizes.filter(col("_size") > n_rows / n_files / 2)
    # Only large groups may be split across range partitions.
    split_key = when(isnotnull("_size"), struct(*then_by, xxhash64(*rows.columns)))
    partitioned = join_skewed(
        hashed, large_groups, ["_group"], "left"
    ).repartitionByRange(n_files, *together, split_key)
    return partitioned.select(*rows.columns).sortWithinPartitions(*together, *then_by)
