"""Scalar representations of array columns, for reports and tools that require flat rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat_ws,
    lit,
    transform,
)

from clearwell.functions.expressions import ColumnOrName


def list_length(entries: ColumnOrName) -> Column:
    """Return the number of entries, or 0 for a null array."""
    return coalesce(array_size(entries), lit(0)).cast("long")


def format_list(entries: ColumnOrName, fields: Sequence[str]) -> Column:
    """Format the entries in order as ``a|b|c;a|b|c``, rendering nulls as empty strings."""

    def format_entry(entry: Column) -> Column:
        return array_join(
            array(*(entry[name] for name in fields)), "|", null_replacement=""
        )

    return concat_ws(";", transform(entries, format_entry))
