"""Tests for reports against small hand-computed cases covering ties, nulls and boundary values."""

from math import inf, nan

import pytest

from clearwell import catalog
from clearwell.sources.tables import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.samples import (
    batch,
    make_delivery,
    extract,
    page,
    record,
    make_responses,
    result,
    parse_utc,
    make_stream_records,
    write_table,
)

NEW_YEAR = parse_utc("2025-01-01")
YEAR_END = parse_utc("2024-12-31T23:59:59.999999")
BACT = "conformite_limites_bact_prelevement"
PC = "conformite_limites_pc_prelevement"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query and collects the named columns. Omitted tables are empty."""

    def run_query(name, columns, **tables):
        for table in SCHEMAS:
            write_table(tmp_path / f"{table}.parquet", table, tables.get(table, []))
        return collect_sorted_rows(
            catalog.queries()[name](spark, str(tmp_path)), *columns.split()
        )

    return run_query


def test_summary_reports_include_empty_tables(run):
    dates = {"A1": NEW_YEAR, None: YEAR_END, "": None}
    rows = [result(key, date_prelevement=date) for key, date in dates.items()] * 2
    assert run("duplicate_count", "", raw_results=rows) == [
        ("narrow_results", 0),
        ("raw_results", 3),
        ("result_feed", 0),
    ]
    assert run("time_coverage", "", raw_results=rows) == [
        ("narrow_results", 0, None, None),
        ("raw_results", 2, YEAR_END, NEW_YEAR),
        ("result_feed", 0, None, None),
    ]


def test_conformity_rates(run):
    def make_row(sample_code, commune="A", date=NEW_YEAR, **verdicts):
        location = {"code_commune": commune, "code_departement": "45"}
        return result(
            code_prelevement=sample_code, date_prelevement=date, **location, **verdicts
        )

    rows = [
        make_row("both", **{BACT: "C"}),
        make_row("both", "B", **{PC: "N"}),
        *[make_row("good", "B", **{PC: "C"})] * 2,
        make_row("unjudged", **{BACT: "c", PC: "D"}),
        make_row("straddling", date=YEAR_END),
        make_row("straddling"),
        make_row("undated", date=None, **{PC: "N"}),
        make_row(None, **{PC: "N"}),
    ]
    columns = "annee level zone n_samples n_failing n_conforming conformity_rate"
    assert run("conformity_rates", columns, raw_results=rows) == [
        (2024, "commune", "A", 1, 0, 0, None),
        (2024, "departement", "45", 1, 0, 0, None),
        (2024, "total", "all", 1, 0, 0, None),
        (2025, "commune", "A", 2, 1, 0, 0.0),
        (2025, "commune", "B", 1, 0, 1, 1.0),
        (2025, "departement", "45", 3, 1, 1, 0.5),
        (2025, "total", "all", 3, 1, 1, 0.5),
    ]


def test_limit_exceedances(run):
    bounds = {
        "limite_qualite_parametre": "<= 2,5 u",
        "reference_qualite_parametre": ">=1 et <=2",
    }
    measures = (0.5, 1.0, 2.5, 2.6, 2.6, inf, nan, None)
    rows = [result(None, resultat_numerique=measure, **bounds) for measure in measures]
    rows += [
        result(limite_qualite_parametre="< 1"),
        result(date_prelevement=None, **bounds),
    ]
    columns = "kind annee n_judged n_outside outside_share"
    assert run("limit_exceedances", columns, raw_results=rows) == [
        ("limite", 2025, 4, 1, 0.25),
        ("reference", 2025, 4, 3, 0.75),
    ]


def test_snapshot_diff(run):
    before = [
        ("same", 1),
        ("same", 2),
        ("void", nan),
        ("quoted", 3.0),
        ("gone", 4.0),
        (None, 5),
    ]
    after = [("same", 2), ("void", None), ("quoted", "3.0"), ("new", 6.5), (7, 7.0)]
    existing_rows = [result(key, resultat_numerique=value) for key, value in before]
    incoming_records = [record(key, resultat_numerique=value) for key, value in after]
    assert run(
        "snapshot_diff",
        "reference_analyse batch_id change old_value new_value",
        raw_results=[*existing_rows, result("elsewhere", code_commune="B")],
        record_batches=[batch(1, 1, day=1), batch(2, 1, day=1), batch(3, 1)],
        wire_records=make_stream_records(
            {1: [record("tied")], 2: [*incoming_records, "{"], 3: [record("older")]}
        ),
    ) == [
        ("gone", 2, "removed", 4.0, None),
        ("new", 2, "added", None, 6.5),
        ("quoted", 2, "changed", 3.0, None),
    ]


def test_count_reconciliation(run):
    responses = make_responses(
        (1, "p1", 200, page([record("replaced")], count=9)),
        (1, "p1", 399, page([record("A1"), record("A1"), record(None)], count=3)),
        (2, "p1", 200, page([record("A1")], "p2", count=2)),
        (2, "p2", 400, page([record("A2")])),
        (3, "p1", 200, page([record("A1")], count=1)),
        (3, "stray", 200, page([record("A2")], count=2)),
        (4, "p1", 200, page([record(1)], count="1")),
    )
    runs = [extract(extract_id) for extract_id in range(1, 6)]
    assert run("count_reconciliation", "", extract_runs=runs, api_pages=responses) == [
        (1, 3, 3, 1, "match"),
        (2, 2, 1, 1, "short"),
        (3, 1, 2, 2, "surplus"),
        (4, None, 1, 0, "unknown"),
        (5, None, 0, 0, "unknown"),
    ]


def test_publication_delay(run):
    year_end_sample = {"date_prelevement": parse_utc("2025-12-31T23:59:59")}
    feed = [
        make_delivery(day, day, f"A{day}", **year_end_sample) for day in range(1, 20)
    ]
    feed += [
        make_delivery(30, 0, "tied", date_prelevement=parse_utc("2026-01-03")),
        make_delivery(31, 0, "tied"),
    ]
    feed += [
        make_delivery(40, 0, "undated", date_prelevement=None),
        make_delivery(41, 1, "undated"),
    ]
    feed += [make_delivery(50, 0, "stored"), make_delivery(51, 0, None)]
    delays = run(
        "publication_delay", "", result_feed=feed, raw_results=[result("stored")]
    )
    assert delays == [("1340", 20, 10, 19, 20)]


def test_network_coverage(run):
    network_years = [("N1", year) for year in (2023, 2024, 2025, 2025, 2026, None)] + [
        ("N2", 2025)
    ]
    commune_networks = [
        {"code_commune": "45234", "code_reseau": network, "annee": year}
        for network, year in network_years
    ]
    samples = [("S1", YEAR_END), ("S2", NEW_YEAR), ("S2", NEW_YEAR), ("S3", NEW_YEAR)]
    samples += [(None, parse_utc("2025-06-01")), ("S4", None)]
    rows = [
        result(code_prelevement=code, date_prelevement=date) for code, date in samples
    ]
    columns = "code_reseau annee n_samples last_sampled_at"
    assert run(
        "network_coverage", columns, commune_networks=commune_networks, raw_results=rows
    ) == [
        ("N1", 2023, 0, None),
        ("N1", 2024, 1, YEAR_END),
        ("N1", 2025, 2, NEW_YEAR),
        ("N1", 2026, 0, NEW_YEAR),
        ("N2", 2025, 0, None),
    ]


def test_business_rules(run):
    rows = [
        result(resultat_numerique=value)
        for value in (-0.1, -0.1, 0.0, -0.0, -inf, None)
    ]
    rows += [result(code_departement=code) for code in ("45", "46", "45234")]
    rows += [
        result(resultat_alphanumerique="<1", resultat_numerique=value)
        for value in (0.0, 1.0)
    ]
    rows += [
        result(code_type_parametre="O", resultat_numerique=value)
        for value in (None, nan)
    ]
    assert run("check_rule", "check_name observed passed", raw_results=rows) == [
        ("commune_in_department", 1, False),
        ("measure_not_negative", 2, False),
        ("qualitative_has_no_measure", 0, True),
        ("undetected_is_zero", 1, False),
    ]


def test_top_communes(run):
    def make_row(commune, measure, date=NEW_YEAR):
        return result(
            code_commune=commune, resultat_numerique=measure, date_prelevement=date
        )

    spring = parse_utc("2025-04-01")
    summer = parse_utc("2025-07-01")
    rows = [make_row(commune, 5.0) for commune in "aJIHGFEDCB"]
    rows += [
        make_row("Z", 9.0, summer),
        make_row("Z", 9.0, spring),
        make_row("Z", 1.0),
        make_row("Z", inf),
    ]
    rows += [
        make_row(None, 99.0),
        make_row("Y", 99.0, None),
        make_row("Y", 2.0, YEAR_END),
    ]
    columns = "annee position code_commune value_max peak_at"
    assert run("top_communes", columns, raw_results=rows) == [
        (2024, 1, "Y", 2.0, YEAR_END),
        (2025, 1, "Z", 9.0, spring),
        *(
            (2025, rank, commune, 5.0, NEW_YEAR)
            for rank, commune in enumerate("BCDEFGHIJ", 2)
        ),
    ]


def test_schema_drift(run):
    def make_record_without(field, **overrides):
        return {
            name: value for name, value in record(**overrides).items() if name != field
        }

    payloads = {
        1: [make_record_without("nom_moa", extra=None, code_commune=1)] * 2
        + [make_record_without("nom_moa"), "[]"],
        2: [
            make_record_without("nom_uge"),
            record(resultat_numerique=None, reseaux=None),
        ],
        3: [None, "{"],
    }
    batches = [batch(batch_id, None) for batch_id in payloads]
    columns = "batch_id field drift n_records"
    assert run(
        "schema_drift",
        columns,
        record_batches=batches,
        wire_records=make_stream_records(payloads),
    ) == [
        (1, "code_commune", "retyped", 2),
        (1, "extra", "unknown", 2),
        (1, "nom_moa", "vanished", 3),
    ]


def test_field_census(run):
    nested_record = {
        "a": "1",
        "reseaux": [{"code": None}, {"code": True}, [{"deep": 1}], 0],
    }
    payloads = [
        nested_record,
        nested_record,
        '{"\\u0061": 1e3, "reseaux": {"code": 1}}',
        {},
        '[{"a": 1}]',
        None,
    ]
    assert run(
        "field_census",
        "field kind n_values",
        wire_records=make_stream_records({1: payloads}),
    ) == [
        ("a", "number", 1),
        ("a", "string", 2),
        ("reseaux", "array", 2),
        ("reseaux", "object", 1),
        ("reseaux.code", "boolean", 2),
        ("reseaux.code", "null", 2),
    ]


def test_fetch_check_load_reports_first_failed_check_per_extract(run):
    latest_record = record("A2", date_prelevement="2025-06-01T01:00:00+01:00")
    cases = {
        "superseded": page([record()], count=1),
        "loaded": page([record(code_commune=None), latest_record], count=2),
        "fetch": page([record()], "p1", count=1),
        "schema": page([record(resultat_numerique="1", date_prelevement="soon")]),
        "rows": page([record()], count="1"),
        "columns": page([], count=0),
        "unique": page([record(None), record(None, code_commune="B")], count=2),
        "scope": page([record(code_parametre=None)], count=1),
        "dates": page([record(date_prelevement="2025-02-29", reseaux=None)], count=1),
        "reseaux": page([record(reseaux=None)], count=1),
    }
    responses = make_responses(
        *(
            (extract_id, "p1", 200, body)
            for extract_id, body in enumerate(cases.values())
        )
    )
    outcomes = run(
        "fetch_check_load",
        "",
        extract_runs=map(extract, range(10)),
        api_pages=responses,
    )
    assert outcomes == [
        (
            extract_id,
            name,
            *((2, parse_utc("2025-06-01")) if name == "loaded" else (0, None)),
        )
        for extract_id, name in enumerate(cases)
    ]
