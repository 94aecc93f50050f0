"""Named Parquet tables with atomic commits and snapshot isolation.

Spark's overwrite mode deletes the old files before the new ones are written, so a failed load
loses the table. Instead, every write goes to a new folder under ``data/`` and becomes visible only
when a commit file under ``commits/`` references it. The latest commit file defines the state of
the warehouse. A reader sees the version it started with until that version is expired.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import takewhile
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearwell.functions.expressions import quoted, text_literal
from clearwell.session import run_concurrently
from clearwell.storage.layers import Layer, StoredTable, build_merge_on_read_sql
from clearwell.storage.paths import SharedPath
from clearwell.storage.scratch import new_scratch_folder

# Suffix of the additional view that exposes a table's lineage columns.
LINEAGE_SUFFIX = "_lineage"

_ROUTE_COLUMN = "routed_to"
# Compact this many layers with the same merge count into one, keeping the layer count logarithmic.
_LAYER_COMPACTION_THRESHOLD = 4

_log = logging.getLogger(__name__)


class UnknownTableError(LookupError):
    """The table does not exist in this snapshot."""


class UnknownVersionError(LookupError):
    """The requested version was never committed or has expired."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed a conflicting change first, so the transaction was aborted."""


@dataclass(frozen=True)
class ExpirationReport:
    """Retained and removed versions, plus obsolete paths left by earlier runs."""

    kept: list[int]
    removed: list[int]
    removable: list[str]


@dataclass
class _Commit:
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def folders(self) -> set[str]:
        """Return the top-level folders under ``data/`` that this version references."""
        layers = [layer for table in self.tables.values() for layer in table.layers]
        paths = (
            path for layer in layers for path in (*layer.folders, *layer.masks.values())
        )
        return {path.partition("/")[0] for path in paths}


class Warehouse:
    """Versioned tables under one root folder. All sessions that open it see the same data."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        dataset: str | None = None,
    ) -> None:
        """Open ``location``, or create a temporary, application-scoped warehouse if omitted.

        If ``dataset`` is set, the latest version of each table is registered in the Spark catalog
        as ``dataset.table``, so any session sharing the catalog can query it with SQL.
        """
        self.spark, self.dataset = spark, dataset
        self.root = SharedPath(
            spark.sparkContext, location or new_scratch_folder(spark)
        )
        self._last_seen = 0
        self._written: set[str] = set()
        self._bases: list[int] = []
        self._catalogued = _Commit()
        self._cataloguing = Lock()
        self._update_catalog()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at ``version``, defaulting to the latest commit."""
        return Snapshot(
            self, self._last_commit() if version is None else self._commit(version)
        )

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically overwrite a table with ``rows`` and return the committed table."""
        with self.transaction() as txn:
            txn.replace(name, rows)
        return self.table(name)

    def register_views(self) -> None:
        """Register the current version of every table as a temporary view in this session."""
        snapshot = self.snapshot()
        for name in snapshot.names():
            snapshot.table(name).createOrReplaceTempView(name)
            if snapshot.stored(name).lineage:
                snapshot.with_lineage(name).createOrReplaceTempView(
                    name + LINEAGE_SUFFIX
                )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error.

        Concurrent writers are allowed as long as they modify different tables.
        """
        base = self._last_commit()
        staged = deepcopy(base)
        self._bases.append(base.version)
        try:
            yield Transaction(self, staged)
            committed = staged == base
            while not committed:
                committed = self._try_commit(
                    _rebase_commit(base, staged, self._last_commit())
                )
        finally:
            self._bases.remove(base.version)
        self._update_catalog()

    def expire(self, keep: int) -> ExpirationReport:
        """Expire all versions except the latest ``keep`` and those used by open transactions.

        Only paths written by this instance are deleted. Paths read from commit files are not
        trusted for deletion, so those left by earlier runs are reported as ``removable`` instead.
        """
        if keep < 1:
            raise ValueError("the last version must be kept")
        versions = self._versions()
        oldest_retained = min([*versions[-keep:], *self._bases], default=0)
        retained = [version for version in versions if version >= oldest_retained]
        expired = [version for version in versions if version < oldest_retained]

        def get_data_paths(version_ids: list[int]) -> set[str]:
            return {
                f"data/{name}"
                for v in version_ids
                for name in self._commit(v).folders()
            }

        unused = get_data_paths(expired) - get_data_paths(retained)
        # Readers probe successive versions to find the latest, so the commit log must have no gaps.
        removed = list(
            takewhile(lambda version: _commit_path(version) in self._written, expired)
        )
        for path in [*map(_commit_path, removed), *(unused & self._written)]:
            (self.root / path).remove()
        removable = [
            *map(_commit_path, expired[len(removed) :]),
            *sorted(unused - self._written),
        ]
        _log.info("%s: kept versions %s, removed %s", self.root, retained, removed)
        return ExpirationReport(
            retained, removed, [str(self.root / path) for path in removable]
        )

    def new_folder(self, prefix: str) -> str:
        """Allocate a unique folder name under ``data/``."""
        folder = f"{prefix}-{uuid4().hex}"
        self._written.add(f"data/{folder}")
        return folder

    def _try_commit(self, commit: _Commit) -> bool:
        """Write ``commit`` as the next version. Return False if another writer claimed it first."""
        commit.version += 1
        temp_path = self.root / "commits" / f"{uuid4().hex}.draft"
        temp_path.write_text(json.dumps(asdict(commit)))
        if not temp_path.rename_if_free(self.root / _commit_path(commit.version)):
            temp_path.remove()
            return False
        self._written.add(_commit_path(commit.version))
        return True

    def _versions(self) -> list[int]:
        names = (self.root / "commits").children("*.json")
        return [int(name.removesuffix(".json")) for name in names]

    def _last_commit(self) -> _Commit:
        """Return the latest commit, probing from the last seen version to avoid relisting."""
        version = self._last_seen
        if not (version and (self.root / _commit_path(version)).exists()):
            version = max(self._versions(), default=0)
        while (self.root / _commit_path(version + 1)).exists():
            version += 1
        self._last_seen = version
        return self._commit(version) if version else _Commit()

    def _commit(self, version: int) -> _Commit:
        commit_file = self.root / _commit_path(version)
        if not commit_file.exists():
            raise UnknownVersionError(version)
        state = json.loads(commit_file.read_text())
        tables = {
            name: StoredTable.from_json(entry)
            for name, entry in state["tables"].items()
        }
        return _Commit(version, tables, state["marks"])

    def _update_catalog(self) -> None:
        """Point the dataset's views at the latest version. Each ALTER VIEW is atomic."""
        if self.dataset is None:
            return
        with self._cataloguing:
            latest = self._last_commit()
            run_sql = self.spark.sql
            old_views = self._views(self._catalogued)
            new_views = self._views(latest)
            location = text_literal((self.root / "catalog").qualified())
            run_sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.dataset)} LOCATION {location}"
            )
            for view in old_views.keys() - new_views.keys():
                run_sql(f"DROP VIEW IF EXISTS {view}")
            for view, query in new_views.items() - old_views.items():
                command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
                run_sql(f"{command} VIEW {view} AS {query}")
            self._catalogued = latest

    def _views(self, commit: _Commit) -> dict[str, str]:
        def to_relation(folders: Sequence[str]) -> str:
            return "parquet." + quoted(
                f"{self.root.qualified()}/data/{{{','.join(folders)}}}"
            )

        views = {}
        for name, table in commit.tables.items():
            for suffix in ["", LINEAGE_SUFFIX] if table.lineage else [""]:
                query = build_merge_on_read_sql(
                    table.layers, table.schema(bool(suffix)), to_relation
                )
                views[f"{quoted(self.dataset)}.{name}{suffix}"] = query
        return views


class Snapshot:
    """A consistent view of all tables at one version."""

    def __init__(self, warehouse: Warehouse, commit: _Commit) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._data = warehouse.root / "data"
        self._tables = commit.tables
        self.version = commit.version
        # Per-writer progress markers, committed atomically with the data.
        self.marks = commit.marks

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def stored(self, name: str) -> StoredTable:
        if name not in self:
            raise UnknownTableError(name)
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        return self.with_lineage(name).drop(*self.stored(name).lineage)

    def with_lineage(self, name: str) -> DataFrame:
        """Read a table, including any lineage columns that record the source of merged rows."""
        return self._resolve(name, self.stored(name).layers)

    def files(self, name: str) -> DataFrame:
        """Return the ``file_path`` and ``file_size`` of each non-empty data file in a table."""
        folders = [
            folder for layer in self.stored(name).layers for folder in layer.folders
        ]
        df = self._read(name, folders)
        return df.select("_metadata.file_path", "_metadata.file_size").distinct()

    def _resolve(self, name: str, layers: Sequence[Layer]) -> DataFrame:
        if not any(layer.masks for layer in layers[1:]):
            return self._read(
                name, [folder for layer in layers for folder in layer.folders]
            )
        scans = {}

        def register_scan(folders: Sequence[str]) -> str:
            scans[alias := f"scan{len(scans)}"] = self._read(name, folders)
            return f"{{{alias}}}"

        query = build_merge_on_read_sql(
            layers, self.stored(name).schema(), register_scan
        )
        return self._spark.sql(query, **scans)

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self.stored(name).schema())
        return reader.parquet(*(str(self._data / folder) for folder in folders))


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Others see them only after the commit."""

    def declare(self, name: str, schema: StructType, as_lineage: bool = False) -> None:
        """Create a table or add its missing columns. New columns are null for existing rows.

        With ``as_lineage``, columns added to an existing table become hidden lineage columns.
        """
        if not (name.isidentifier() and name.isascii()):
            raise ValueError(
                f"a table name takes letters, digits and underscores: {name!r}"
            )
        table = self._tables.setdefault(name, StoredTable(schema.jsonValue()))
        current_schema = table.schema()
        new_columns = [
            column for column in schema if column.name not in current_schema.names
        ]
        table.schema_json = StructType([*current_schema, *new_columns]).jsonValue()
        table.lineage += [column.name for column in new_columns if as_lineage]

    def append(
        self, name: str, rows: DataFrame, **parquet_options: int | str
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and read back the appended rows."""
        folder = self._write(name, rows, **parquet_options)
        self.stored(name).add(folder, rows.columns)
        return self._read(name, [folder])

    def append_routed(
        self,
        rows: DataFrame,
        route: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``route``, evaluating ``rows`` only once.

        ``columns_by_table`` maps each target table to the columns it exposes.
        """
        for name, columns in columns_by_table.items():
            self._admit(name, StructType([rows.schema[column] for column in columns]))
        folder = self._warehouse.new_folder("routed")
        rows.withColumn(_ROUTE_COLUMN, route).write.partitionBy(_ROUTE_COLUMN).parquet(
            str(self._data / folder)
        )
        appended = {}
        for name, columns in columns_by_table.items():
            path = f"{folder}/{_ROUTE_COLUMN}={name}"
            if has_rows := (self._data / path).exists():
                self.stored(name).add(path, columns)
            appended[name] = self._read(name, [path] if has_rows else [])
        return appended

    def drop(self, *names: str) -> None:
        """Drop the given tables from this version if they exist."""
        for name in names:
            self._tables.pop(name, None)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read them back."""
        self.drop(name)
        return self.append(name, rows)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self._spark, (partial(self.replace, *table) for table in tables.items())
        )

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows that match on ``keys``; read them back."""
        folder = self._write(name, rows)
        self._stack(
            name, Layer(rows.columns, [folder], {",".join(keys): folder}, merges=1)
        )
        return self._read(name, [folder])

    def swap(self, name: str, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, then insert ``rows``."""
        masks = {",".join(keys_df.columns): self._write(name, keys_df)}
        self._stack(
            name, Layer(rows.columns, [self._write(name, rows)], masks, merges=1)
        )

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns."""
        masks = {",".join(keys_df.columns): self._write(name, keys_df)}
        self._stack(name, Layer([], [], masks, merges=1))

    def _stack(self, name: str, new_layer: Layer) -> None:
        layers = self.stored(name).layers
        layers.append(new_layer)
        # Skip the base layer: it may be a full load, which only table compaction rewrites.
        recent = layers[1:][-_LAYER_COMPACTION_THRESHOLD:]
        if [layer.merges for layer in recent] == [
            new_layer.merges
        ] * _LAYER_COMPACTION_THRESHOLD:
            merged_df, masks = self._resolve(name, recent), {}
            for keys in {keys for layer in recent for keys in layer.masks}:
                mask_df = self._read(
                    name, [layer.masks[keys] for layer in recent if keys in layer.masks]
                )
                masks[keys] = self._write(
                    name, mask_df.select(*keys.split(",")).distinct()
                )
            del layers[-_LAYER_COMPACTION_THRESHOLD:]
            folders = [self._write(name, merged_df.hint("rebalance"))]
            self._stack(
                name,
                Layer(
                    merged_df.columns,
                    folders,
                    masks,
                    new_layer.merges * _LAYER_COMPACTION_THRESHOLD,
                ),
            )

    def _admit(self, name: str, schema: StructType) -> None:
        if name not in self:
            self.declare(name, schema)
        existing = {column.simpleString() for column in self.stored(name).schema()}
        unknown = [
            col.simpleString() for col in schema if col.simpleString() not in existing
        ]
        if unknown:
            raise ValueError(f"table {name} has no column {', '.join(unknown)}")

    def _write(self, name: str, rows: DataFrame, **parquet_options: int | str) -> str:
        self._admit(name, rows.schema)
        folder = self._warehouse.new_folder(name)
        rows.write.options(**parquet_options).parquet(str(self._data / folder))
        return folder


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _rebase_commit(base: _Commit, staged: _Commit, latest: _Commit) -> _Commit:
    """Apply the table and progress marker changes staged since ``base`` to ``latest``."""
    for section in ("tables", "marks"):
        old, new, current = (
            getattr(commit, section) for commit in (base, staged, latest)
        )
        for name in old.keys() | new.keys():
            if old.get(name) == new.get(name):
                continue
            if current.pop(name, None) != old.get(name):
                raise ConcurrentCommitError(f"{name} was changed by another writer")
            if name in new:
                current[name] = new[name]
    return latest
