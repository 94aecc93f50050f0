"""Fetch scopes from the paginated API in parallel.

Pages within a scope are linked by ``next`` and must be fetched sequentially, so work is parallelized
across scopes. Executors only fetch. Every attempt, successful or not, is recorded as a row, and
validation of pages and records is left to downstream Spark jobs.
"""

import gzip
import json
import time
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, url_encode

from clearwell.schema import SCOPE_KEYS

PAGE_SIZE = 1000

# Takes a URL and a timeout in seconds. Returns the status and body, or raises OSError.
Transport = Callable[[str, float], tuple[int, str]]

_RESPONSE_SCHEMA = (
    "extract_id long, url string, fetched_at timestamp, http_status int, body string"
)
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "extract_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

# Client errors that should be retried: Request Timeout and Too Many Requests.
RETRYABLE_CLIENT_ERRORS = (408, 429)


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings. The backoff doubles after each failed attempt."""

    connections: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 4
    pause_seconds: float = 1.0
    scopes_per_commit: int = 2_000


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request (default transport). URLs come from the API, so only HTTP(S) is allowed."""
    if not url.lower().startswith(("http://", "https://")):
        raise OSError(f"not a web address: {url}")
    headers = {"Accept": "application/json", "Accept-Encoding": "gzip"}
    try:
        try:
            response = urlopen(Request(url, headers=headers), timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            content = response.read()
            if response.headers.get("Content-Encoding") == "gzip":
                content = gzip.decompress(content)
            return response.status, content.decode(errors="replace")
    except (HTTPException, EOFError, ValueError, zlib.error) as error:
        raise OSError(f"no complete answer from {url}") from error


def first_url(endpoint: str, page_size: int = PAGE_SIZE) -> Column:
    """Build the first-page URL for each row's scope. Subsequent URLs come from the API."""
    filters = (concat(lit(f"{name}="), url_encode(name)) for name in SCOPE_KEYS)
    query = concat_ws("&", *filters, lit(f"page=1&size={page_size}"))
    return concat(lit(endpoint + ("&" if "?" in endpoint else "?")), query)


def fetch_pages(
    extracts: DataFrame,
    transport: Transport = http_get,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Paginate each ``extract_id`` from its ``first_url`` and return one row per request attempt.

    Every action on the result calls the API again, so write it once and read it back. Each task
    holds one page at a time, and at most ``policy.connections`` tasks run.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for extract in batch.to_pylist():
                for response in _paginate(extract["first_url"], transport, policy):
                    row = {"extract_id": extract["extract_id"], **response}
                    yield pa.RecordBatch.from_pylist([row], _ARROW_RESPONSE_SCHEMA)

    requests = extracts.select("extract_id", "first_url")
    requests = requests.repartition(policy.connections, "first_url")
    return requests.sortWithinPartitions("first_url").mapInArrow(
        fetch_partition, _RESPONSE_SCHEMA
    )


def _paginate(
    url: str | None, transport: Transport, policy: FetchPolicy
) -> Iterator[dict]:
    visited = set()
    while url and url not in visited:
        visited.add(url)
        page = None
        for attempt in range(policy.attempts):
            if attempt:
                time.sleep(policy.pause_seconds * 2 ** (attempt - 1))
            try:
                status, body = transport(url, policy.timeout_seconds)
            except OSError:
                status, body = None, None
            yield {
                "url": url,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
            }
            page = _parse_valid_page(status, body)
            if page or _is_permanent_error(status):
                break
        url = page["next"] if page else None


def _parse_valid_page(status: int | None, body: str | None) -> dict | None:
    if status is None or status >= 400:
        return None
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    match page:
        case {"data": list(), "next": str() | None}:
            return page
    return None


def _is_permanent_error(status: int | None) -> bool:
    return (
        status is not None
        and 400 <= status < 500
        and status not in RETRYABLE_CLIENT_ERRORS
    )
