"""Load typed extracts into the raw table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clearwell.functions.times import is_invalid_instant
from clearwell.operators.checks import Check, enforce_checks, run_checks
from clearwell.operators.conform import conform
from clearwell.schema import RESULT_SCHEMA, SAMPLED_AT
from clearwell.storage.warehouse import Warehouse

RAW_TABLE = "raw_results"
INVALID_DATES = "invalid_date_rows"

_log = logging.getLogger(__name__)


class EmptyLoadError(RuntimeError):
    """Raised when a load has no rows, which usually means a broken extract, not an empty source."""


@dataclass(frozen=True)
class LoadSummary:
    """A table's version, row count and column count, as read back after a load."""

    table: str
    version: int
    n_rows: int
    n_columns: int


def replace_results(
    results: DataFrame,
    warehouse: Warehouse,
    table: str = RAW_TABLE,
    allow_empty: bool = False,
    gate: Sequence[Check] = (),
) -> LoadSummary:
    """Overwrite the whole table with ``results``, conformed to the result schema.

    Scopes absent from ``results`` are removed. If the load fails, or the written rows fail a
    check in ``gate``, the table is left unchanged.
    """
    with warehouse.transaction() as txn:
        written = txn.replace(table, conform(results, RESULT_SCHEMA))
        if not allow_empty and written.isEmpty():
            raise EmptyLoadError(f"refusing to replace {table} with no rows")
        if gate:
            enforce_checks(run_checks(written, gate))
    load_summary = describe_table(warehouse, table)
    _log.info("%s: stored %d rows", table, load_summary.n_rows)
    return load_summary


def describe_table(warehouse: Warehouse, table: str = RAW_TABLE) -> LoadSummary:
    """Describe a published table. The row count comes from the Parquet footers."""
    snapshot = warehouse.snapshot()
    stored = snapshot.table(table)
    return LoadSummary(table, snapshot.version, stored.count(), len(stored.columns))


def load_with_string_dates(
    results: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Publish an extract whose dates are still strings, quarantining the rows with invalid dates."""
    has_invalid_date = is_invalid_instant(SAMPLED_AT)
    conformed = conform(results.filter(~has_invalid_date), RESULT_SCHEMA)
    with warehouse.transaction() as txn:
        txn.replace_all(
            {table: conformed, INVALID_DATES: results.filter(has_invalid_date)}
        )
    return warehouse.table(table)
