"""Test API fetching with a mock transport. The endpoint and responses are synthetic."""

import gzip
import io
from dataclasses import replace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from clearwell import cli
from clearwell.plans.ingestion import fetching
from clearwell.plans.ingestion.extracts import ingest
from clearwell.plans.ingestion.fetching import PAGES, fetch_scopes
from clearwell.sources import service
from tests.compare import collect_sorted_rows
from tests.samples import page, record

ENDPOINT = "https://water.example/results"
FETCH_POLICY = service.FetchPolicy(connections=2, attempts=3, pause_seconds=0)


def first(commune):
    return f"{ENDPOINT}?code_commune={commune}&code_parametre=1340&page=1&size=1000"


def make_mock_transport(responses):
    """Build a transport that returns each URL's responses in order and times out once exhausted."""

    def transport(url, timeout):
        if not responses.get(url):
            raise TimeoutError(url)
        return responses[url].pop(0)

    return transport


def fetch(spark, warehouse, communes, responses, policy=FETCH_POLICY, run=None):
    scopes = [(commune, "1340") for commune in communes]
    scopes = spark.createDataFrame(scopes, "code_commune string, code_parametre string")
    return fetch_scopes(
        scopes, ENDPOINT, warehouse, 1000, make_mock_transport(responses), policy, run
    )


def listing(folder, warehouse, communes):
    """Write a scopes CSV for the given communes and return the CLI options to fetch them."""
    scopes_path = folder / "scopes.csv"
    scopes_path.write_text(
        "code_commune,code_parametre\n" + ",1340\n".join([*communes, ""])
    )
    return [
        "--endpoint",
        ENDPOINT,
        "--warehouse",
        str(warehouse.root),
        "--scopes",
        str(scopes_path),
    ]


def test_each_attempt_is_stored_once_and_scope_failures_are_isolated(spark, warehouse):
    responses = {
        first("A%26B"): [
            (503, "busy"),
            (200, '{"data": ['),
            (206, page([record("A1")], "opaque-2")),
        ],
        "opaque-2": [(206, page([], "opaque-3"))],
        "opaque-3": [(429, ""), (200, page([record("A2")], ""))],
        first("gone"): [(404, "no"), (200, page([record("never asked for")]))],
        first("loop"): [(200, page([record("L1")], first("loop")))] * 2,
    }
    extracts_df, pages_df = fetch(
        spark, warehouse, ["A&B", "A&B", "gone", "loop", "mute", None], responses
    )
    joined_df = pages_df.join(extracts_df, "extract_id")
    attempts = collect_sorted_rows(
        joined_df, "code_commune", "response_id", "http_status"
    )
    assert [(commune, status) for commune, _, status in attempts] == [
        *(("A&B", status) for status in (503, 200, 206, 206, 429, 200)),
        ("gone", 404),
        ("loop", 200),
        *[("mute", None)] * 3,
    ]
    report = ingest(extracts_df, pages_df, warehouse)
    assert collect_sorted_rows(warehouse.table("raw_results"), "reference_analyse") == [
        ("A1",),
        ("A2",),
    ]
    assert collect_sorted_rows(report.failures, "code_commune", "outcome") == [
        (None, "blank_scope"),
        ("gone", "http_error"),
        ("loop", "loop"),
        ("mute", "http_error"),
    ]


def test_extract_and_response_ids_increase_across_runs(spark, warehouse):
    for status in (400, 404):
        fetch(spark, warehouse, ["A"], {first("A"): [(status, "")]})
    earlier, later = collect_sorted_rows(
        warehouse.table(PAGES), "http_status", "extract_id", "response_id"
    )
    assert earlier[1] < later[1] and earlier[2] < later[2]


def test_resumed_fetch_requests_only_uncommitted_scopes(spark, warehouse, monkeypatch):
    def fail_on_second_chunk(*args):
        if not warehouse.table(PAGES).isEmpty():
            raise InterruptedError
        return service.fetch_pages(*args)

    def run_fetch(status):
        responses = {first(commune): [(status, "")] for commune in "ABCDEF"}
        policy = replace(FETCH_POLICY, scopes_per_commit=3)
        return fetch(
            spark, warehouse, "ABCDEF", responses, policy=policy, run="nightly"
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fetching, "fetch_pages", fail_on_second_chunk)
        run_fetch(400)
    n_committed = warehouse.table(PAGES).count()
    extracts_df, pages_df = run_fetch(404)
    assert 0 < n_committed < 6 and collect_sorted_rows(
        extracts_df, "code_commune"
    ) == list(zip("ABCDEF"))
    assert collect_sorted_rows(pages_df, "http_status") == [(400,)] * n_committed + [
        (404,)
    ] * (6 - n_committed)


def test_http_get_decompresses_gzip_and_returns_error_responses(monkeypatch):
    def mock_urlopen(request, timeout):
        assert timeout == 5
        if request.full_url.endswith("down"):
            raise HTTPError(request.full_url, 503, "busy", {}, io.BytesIO(b"later"))
        body = io.BytesIO(gzip.compress("été".encode()))
        return addinfourl(body, {"Content-Encoding": "gzip"}, request.full_url, 206)

    monkeypatch.setattr(service, "urlopen", mock_urlopen)
    assert service.http_get(ENDPOINT, 5) == (206, "été")
    assert service.http_get(f"{ENDPOINT}/down", 5) == (503, "later")
    with pytest.raises(OSError, match="not a web address"):
        service.http_get("file:///anything", 5)


def test_cli_ingests_and_queries_scope(warehouse, monkeypatch, capsys):
    warehouse_args = ["--warehouse", str(warehouse.root)]
    responses = {first("45234"): [(200, page([record("A1"), record("A2")]))]}
    monkeypatch.setattr(service, "http_get", make_mock_transport(responses))
    assert cli.main(["ingest", "--endpoint", ENDPOINT, *warehouse_args]) == 0
    assert (
        "fetched 2 records, built 2 rows of 32 columns, stored 2 rows"
        in capsys.readouterr().out
    )

    monkeypatch.setattr(
        service, "http_get", make_mock_transport({first("45234"): [(404, "")]})
    )
    assert cli.main(["ingest", "--endpoint", ENDPOINT, *warehouse_args]) == 1
    assert "keeps its 2 rows" in capsys.readouterr().out

    assert (
        cli.main(["sql", *warehouse_args, "SELECT inline(reseaux) FROM raw_results"])
        == 0
    )
    assert capsys.readouterr().out.count("BOURG") == 2


def test_partial_load_is_published_only_with_partial_flag(
    warehouse, monkeypatch, tmp_path
):
    responses = {first("01004"): [(200, page([record()]))], first("gone"): [(404, "")]}
    monkeypatch.setattr(service, "http_get", make_mock_transport(responses))
    options = listing(tmp_path, warehouse, ["01004", "gone"])
    for flags, n_stored in (([], 0), (["--partial"], 1)):
        assert cli.main(["ingest", *options, *flags]) == 1
        assert warehouse.table("raw_results").count() == n_stored


def test_cli_reviews_scope_without_loading_it(warehouse, monkeypatch, capsys):
    args = ["review", "--endpoint", ENDPOINT, "--warehouse", str(warehouse.root)]
    for second_reference, exit_code in (("A2", 0), ("A1", 1)):
        body = page([record("A1"), record(second_reference)], count=2)
        monkeypatch.setattr(
            service, "http_get", make_mock_transport({first("45234"): [(200, body)]})
        )
        assert cli.main(args) == exit_code
    assert (
        "failed: 1 unique; each is listed in table review_checks"
        in capsys.readouterr().out
    )
    failed_df = warehouse.table("review_checks").filter("NOT passed")
    assert collect_sorted_rows(failed_df, "check_name", "observed", "expected") == [
        ("unique", 1, 0)
    ]
    assert "raw_results" not in warehouse.snapshot()


def test_multi_scope_review_stores_every_check(
    warehouse, monkeypatch, tmp_path, capsys
):
    communes = [f"C{number}" for number in range(30)]
    responses = {
        first(code): [(200, page([record(code_commune=code)], count=1))]
        for code in communes
    }
    monkeypatch.setattr(service, "http_get", make_mock_transport(responses))
    assert cli.main(["review", *listing(tmp_path, warehouse, communes)]) == 0
    assert "stored 240 checks" in capsys.readouterr().out
    assert warehouse.table("review_checks").count() == 240
    assert warehouse.table("review_summaries").count() == 30


def test_blank_scope_is_reported_and_leaves_table_unchanged(
    warehouse, monkeypatch, tmp_path, capsys
):
    monkeypatch.setattr(
        service,
        "http_get",
        make_mock_transport({first("A"): [(200, page([record()]))]}),
    )
    assert cli.main(["ingest", *listing(tmp_path, warehouse, ["A", "", " "])]) == 1
    assert "failed: 2 blank_scope" in capsys.readouterr().out
    assert warehouse.table("raw_results").isEmpty()


def test_quality_gate_reuses_fetched_pages_and_blocks_load_on_failure(
    warehouse, monkeypatch
):
    args = [
        "ingest",
        "--gate",
        "--endpoint",
        ENDPOINT,
        "--warehouse",
        str(warehouse.root),
    ]
    for second_record, exit_code in (
        (record("A2"), 0),
        (record("B1", code_commune="B"), 1),
    ):
        body = page([record("A1"), second_record], count=2)
        monkeypatch.setattr(
            service, "http_get", make_mock_transport({first("45234"): [(200, body)]})
        )
        assert cli.main(args) == exit_code
        assert collect_sorted_rows(
            warehouse.table("raw_results"), "reference_analyse"
        ) == [("A1",), ("A2",)]
    assert (
        warehouse.table(PAGES).count() == 2
        and warehouse.table("review_checks").count() == 18
    )
    assert collect_sorted_rows(warehouse.table("ingest_receipts"), "outcome") == [
        ("ok",),
        ("scope",),
    ]


def test_cli_passes_options_to_query(spark, folders, tmp_path):
    output_path = str(tmp_path / "result")
    args = ["--data", folders["awkward"], "--count", "3", "--output", output_path]
    assert cli.main(["run", "preview_networks", *args]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "position") == [
        (1,),
        (2,),
        (3,),
    ]
