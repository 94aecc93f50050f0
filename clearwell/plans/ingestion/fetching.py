"""Fetch live extracts into the warehouse so that downstream steps never call the API again."""

from datetime import UTC, datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from clearwell.functions.expressions import any_of
from clearwell.functions.text import clean_text
from clearwell.schema import SCOPE_KEYS
from clearwell.sources.service import (
    PAGE_SIZE,
    FetchPolicy,
    Transport,
    fetch_pages,
    first_url,
    http_get,
)
from clearwell.sources.tables import SCHEMAS
from clearwell.storage.scratch import materialize, release
from clearwell.storage.warehouse import Transaction, Warehouse

EXTRACTS = "extract_runs"
PAGES = "api_pages"

# The Parquet reader decodes thousands of rows from a row group at once. With 1 MB bodies that
# compress tenfold, default-sized row groups would need gigabytes of memory each.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 4,
}


def new_run_name() -> str:
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")


def fetch_scopes(
    scopes: DataFrame,
    endpoint: str,
    warehouse: Warehouse,
    page_size: int = PAGE_SIZE,
    transport: Transport = http_get,
    policy: FetchPolicy = FetchPolicy(),
    run: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fetch each distinct scope once and return the extracts and responses stored for ``run``.

    Scopes are committed in chunks, so an interruption or a lost task costs at most one chunk.
    Reusing a run name resumes that run, fetching only the scopes it has not stored. An API failure
    for one scope does not stop the others. A scope with a blank code is not requested, since the
    API would treat that as no filter. It is stored without a URL and therefore reported as failed.
    """
    run = run or new_run_name()
    with warehouse.transaction() as txn:
        for table in (EXTRACTS, PAGES):
            txn.declare(table, StructType.fromDDL(f"{SCHEMAS[table]}, run string"))

    def read_run_rows(table: str) -> DataFrame:
        return warehouse.table(table).filter(col("run") == run).drop("run")

    pending_scopes = materialize(
        scopes.select(*SCOPE_KEYS).subtract(read_run_rows(EXTRACTS).select(*SCOPE_KEYS))
    )
    n_chunks = ceil(pending_scopes.count() / policy.scopes_per_commit)
    has_blank_code = any_of(clean_text(code).isNull() for code in SCOPE_KEYS)
    for chunk in range(n_chunks):
        chunk_scopes = pending_scopes.filter(
            pmod(xxhash64(*SCOPE_KEYS), n_chunks) == chunk
        )
        requests = chunk_scopes.coalesce(policy.connections).withColumns(
            {
                "page_size": lit(page_size),
                "started_at": lit(datetime.now(UTC)),
                "first_url": when(~has_blank_code, first_url(endpoint, page_size)),
            }
        )
        with warehouse.transaction() as txn:
            extracts = _append_with_ids(txn, EXTRACTS, requests, "extract_id", run)
            responses = fetch_pages(extracts, transport, policy)
            _append_with_ids(txn, PAGES, responses, "response_id", run)
    release(pending_scopes)
    return read_run_rows(EXTRACTS), read_run_rows(PAGES)


def _append_with_ids(
    txn: Transaction, table: str, rows: DataFrame, key: str, run: str
) -> DataFrame:
    """Append rows with ids that increase within each partition and exceed the high-water mark."""
    first_id = txn.marks.get(key, 0) + 1
    id_column = (monotonically_increasing_id() + first_id).alias(key)
    rows_with_ids = rows.select(id_column, "*", lit(run).alias("run"))
    appended = txn.append(table, rows_with_ids, **_SMALL_ROW_GROUP_OPTIONS)
    txn.marks[key] = appended.agg(F.max(key)).first()[0] or first_id
    return appended
