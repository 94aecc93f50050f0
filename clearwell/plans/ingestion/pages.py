"""Parse stored API responses into envelope fields and records, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    struct,
    to_json,
    when,
    zip_with,
)

from clearwell.functions.expressions import is_true
from clearwell.functions.json_values import (
    as_integer,
    as_string,
    is_object,
    get_json_type,
    get_member,
    parse_json_strict,
)
from clearwell.operators.rows import with_computed_column
from clearwell.schema import REFERENCE, SAMPLED_AT
from clearwell.storage.warehouse import Warehouse

PAGE_RECORDS = "page_records"
REJECTED_RESPONSES = "rejected_responses"
REJECTED_RESPONSE_COLUMNS = (
    "response_id",
    "extract_id",
    "url",
    "http_status",
    "fault",
    "body",
)

_ENVELOPE_SCHEMA = "struct<count:variant,next:variant,data:array<variant>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each response once, adding ``data``, ``next_url``, ``n_announced`` and ``fault``.

    ``data`` is null unless the request succeeded and the body is a JSON object with a ``data``
    array. ``fault`` is ``http_error``, ``bad_body`` or null for a valid page. A valid page must
    also have a ``next`` pagination link that is a string or JSON null.
    """
    succeeded = is_true(col("http_status") < 400)
    parsed_pages = with_computed_column(
        pages, "_page", when(succeeded, parse_json_strict("body", _ENVELOPE_SCHEMA))
    )
    data = col("_page.data")
    next_link = col("_page.next")
    is_valid = data.isNotNull() & get_json_type(next_link).isin("string", "null")
    return parsed_pages.select(
        *pages.columns,
        data,
        nullif(as_string(next_link), lit("")).alias("next_url"),
        as_integer(col("_page.count")).alias("n_announced"),
        when(~succeeded, "http_error").when(~is_valid, "bad_body").alias("fault"),
    )


def explode_page_elements(
    parsed_pages: DataFrame, usable: Column, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each ``usable`` page into one row per element, and keep one row per rejected response.

    Element rows have a zero-based ``pos``, the JSON text in ``payload`` and the value in ``element``.
    Rejected responses have their ``fault`` and ``body`` instead.
    """

    def with_payload(element: Column, text: Column) -> Column:
        # Reading an element as text is much cheaper than serializing it, but it unquotes strings.
        payload = when(is_object(element), text).otherwise(to_json(element))
        return struct(element.alias("element"), payload.alias("payload"))

    raw_elements = from_json("body", "data array<string>")["data"]
    classified_pages = parsed_pages.withColumns(
        {
            "_elements": when(usable, zip_with("data", raw_elements, with_payload)),
            "fault": when(~usable, col("fault")),
            "body": when(~usable, col("body")),
        }
    )
    columns = [*REJECTED_RESPONSE_COLUMNS, *keep_columns]
    exploded = classified_pages.select(*columns, posexplode_outer("_elements"))
    return exploded.filter("pos IS NOT NULL OR fault IS NOT NULL").select(
        *columns, "pos", "col.*"
    )


def unpack(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the elements of all valid pages as JSON text and quarantine the invalid responses."""
    element = col("element")
    summary_columns = {
        "is_object": is_object(element),
        REFERENCE: as_string(get_member(element, REFERENCE)),
        "date_text": as_string(get_member(element, SAMPLED_AT)),
    }
    elements = explode_page_elements(parse_pages(pages), isnull("fault"), ["next_url"])
    columns_by_table = {
        PAGE_RECORDS: (
            "response_id",
            "pos",
            "extract_id",
            *summary_columns,
            "next_url",
            "payload",
        ),
        REJECTED_RESPONSES: REJECTED_RESPONSE_COLUMNS,
    }
    target_table = when(isnull("fault"), PAGE_RECORDS).otherwise(REJECTED_RESPONSES)
    with warehouse.transaction() as txn:
        txn.drop(*columns_by_table)
        txn.append_routed(
            elements.withColumns(summary_columns).drop("element"),
            target_table,
            columns_by_table,
        )
    return warehouse.table(PAGE_RECORDS)
