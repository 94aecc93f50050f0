"""Table metadata stored in a commit: the schema and the data folders in write order.

Tables are merge-on-read. Instead of rewriting stored rows, a merge adds a *layer* with its new rows
and the keys that it masks in earlier layers (equality deletes), so its cost is proportional to the
size of the change. Reads apply the masks with an anti-join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType

from clearwell.functions.expressions import quoted


@dataclass
class Layer:
    """A group of data folders that have the same columns."""

    columns: list[str]
    folders: list[str] = field(default_factory=list)
    # Maps comma-separated key columns to a folder of the keys deleted from earlier layers.
    masks: dict[str, str] = field(default_factory=dict)
    # Number of merges combined into this layer.
    merges: int = 0
    # The compaction settings used to write this layer. Reset when rows are appended.
    layout: str | None = None


@dataclass
class StoredTable:
    schema_json: dict
    layers: list[Layer] = field(default_factory=list)
    # Metadata columns that record each row's origin and are not part of the table's logical schema.
    lineage: list[str] = field(default_factory=list)

    @classmethod
    def from_json(cls, entry: dict) -> StoredTable:
        if "paths" in entry:
            # The version 0.1 commit format lists the paths of a single layer.
            names = [column["name"] for column in entry["schema"]["fields"]]
            return cls(
                entry["schema"],
                [Layer(names, entry["paths"])] if entry["paths"] else [],
            )
        return cls(**entry | {"layers": [Layer(**layer) for layer in entry["layers"]]})

    def schema(self, with_lineage: bool = True) -> StructType:
        full_schema = StructType.fromJson(self.schema_json)
        excluded = () if with_lineage else self.lineage
        return StructType(
            [column for column in full_schema if column.name not in excluded]
        )

    def add(self, folder: str, columns: Sequence[str]) -> None:
        if not self.layers or self.layers[-1].columns not in ([], list(columns)):
            self.layers.append(Layer([]))
        latest_layer = self.layers[-1]
        latest_layer.columns, latest_layer.layout = list(columns), None
        latest_layer.folders.append(folder)


def build_merge_on_read_sql(
    layers: Sequence[Layer],
    schema: StructType,
    get_relation: Callable[[Sequence[str]], str],
) -> str:
    """Build a query for rows no later layer masks. ``get_relation`` maps folders to a SQL relation."""

    def build_column_sql(column: StructField, layer: Layer) -> str:
        null_sql = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
        )
        return quoted(column.name) if column.name in layer.columns else null_sql

    def build_layer_sql(layer_index: int, layer: Layer) -> str:
        select_list = ", ".join(build_column_sql(column, layer) for column in schema)
        source = (
            f"FROM {get_relation(layer.folders)}" if layer.folders else "WHERE false"
        )
        return f"SELECT {select_list}, {layer_index} AS _layer {source}"

    union_sql = " UNION ALL ".join(
        build_layer_sql(*item) for item in enumerate(layers or [Layer([])])
    )
    sql = f"SELECT {', '.join(map(quoted, schema.names))} FROM ({union_sql}) AS stored"
    for i, key_spec in enumerate(
        sorted({key_spec for layer in layers for key_spec in layer.masks})
    ):
        keys = [quoted(key) for key in key_spec.split(",")]
        masks_sql = " UNION ALL ".join(
            f"SELECT {', '.join(keys)}, {layer_index} AS _layer FROM {get_relation([layer.masks[key_spec]])}"
            for layer_index, layer in enumerate(layers)
            if key_spec in layer.masks
        )
        join_condition = " AND ".join(f"stored.{key} = m{i}.{key}" for key in keys)
        sql += f" ANTI JOIN ({masks_sql}) AS m{i} ON {join_condition} AND stored._layer < m{i}._layer"
    return sql
