"""Builders for small test inputs. All names, codes, URLs and malformed strings are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clearwell.schema import FIELD_NAMES, TEXT_FIELDS, VERDICT_COLUMNS

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT, _ID = pa.string(), pa.int64()
_RESULT_TYPES = {name: _TEXT for name in FIELD_NAMES} | {
    "resultat_numerique": pa.float64(),
    "date_prelevement": _TIMESTAMP,
    "reseaux": pa.list_(pa.struct({"code": _TEXT, "nom": _TEXT, "debit": _TEXT})),
}
_SCOPE_COLUMNS = {"code_commune": _TEXT, "code_parametre": _TEXT}
_TABLE_COLUMNS = {
    "raw_results": _RESULT_TYPES,
    "result_feed": {"delivery_id": _ID, "received_at": _TIMESTAMP, **_RESULT_TYPES},
    "narrow_results": {
        "reference_analyse": _TEXT,
        **_SCOPE_COLUMNS,
        "date_prelevement": _TEXT,
        "resultat_numerique": pa.float64(),
        "code_unite": _TEXT,
        "reseaux": pa.list_(pa.struct({"nom": _TEXT, "code": _TEXT})),
    },
    "extract_runs": {
        "extract_id": _ID,
        **_SCOPE_COLUMNS,
        "page_size": pa.int32(),
        "started_at": _TIMESTAMP,
        "first_url": _TEXT,
    },
    "api_pages": {
        "response_id": _ID,
        "extract_id": _ID,
        "url": _TEXT,
        "fetched_at": _TIMESTAMP,
        "http_status": pa.int32(),
        "body": _TEXT,
    },
    "record_batches": {
        "batch_id": _ID,
        **_SCOPE_COLUMNS,
        "expected_rows": _ID,
        "landed_at": _TIMESTAMP,
    },
    "wire_records": {"record_id": _ID, "batch_id": _ID, "payload": _TEXT},
    "commune_networks": {
        **dict.fromkeys(
            ("code_commune", "nom_commune", "nom_quartier", "code_reseau"), _TEXT
        ),
        **dict.fromkeys(("nom_reseau", "debut_alim"), _TEXT),
        "annee": pa.int32(),
    },
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def record(reference: object = "A1", **overrides: object) -> dict:
    """Build a complete, valid API record, with optional field overrides."""
    return dict.fromkeys(FIELD_NAMES) | {
        "reference_analyse": reference,
        "code_commune": "45234",
        "code_parametre": "1340",
        "date_prelevement": "2025-03-04T05:06:07Z",
        "resultat_numerique": 12.5,
        "reseaux": [{"code": "N1", "nom": "BOURG"}],
        **overrides,
    }


def result(reference: str | None = "A1", **overrides: object) -> dict:
    """Build a typed result row, with optional field overrides."""
    return (
        record(
            reference,
            date_prelevement=parse_utc("2025-03-04T05:06:07"),
            code_unite="U1",
        )
        | overrides
    )


def make_delivery(
    number: int, day: int, reference: str | None = "A1", **overrides: object
) -> dict:
    received_at = parse_utc("2026-01-01") + timedelta(days=day)
    return {
        "delivery_id": number,
        "received_at": received_at,
        **result(reference, **overrides),
    }


def page(records: list, next_url: object = None, **extra_fields: object) -> str:
    return json.dumps({"next": next_url, "data": records, **extra_fields})


def extract(number: int, commune: str = "45234", day: int = 0) -> dict:
    return {
        "extract_id": number,
        "code_commune": commune,
        "code_parametre": "1340",
        "page_size": 5,
        "started_at": parse_utc("2026-01-01") + timedelta(days=day),
        "first_url": "p1",
    }


def make_responses(*attempts: tuple[int, str, int | None, str | None]) -> list[dict]:
    """Build response rows with sequential IDs from (extract_id, url, http_status, body) tuples."""
    columns = ("extract_id", "url", "http_status", "body")
    return [
        {
            "response_id": response_id,
            "fetched_at": parse_utc("2026-01-01"),
            **dict(zip(columns, attempt)),
        }
        for response_id, attempt in enumerate(attempts, start=1)
    ]


def batch(
    number: int, expected_rows: int | None, commune: str = "45234", day: int = 0
) -> dict:
    return {
        "batch_id": number,
        "code_commune": commune,
        "code_parametre": "1340",
        "expected_rows": expected_rows,
        "landed_at": parse_utc("2026-01-01") + timedelta(days=day),
    }


def make_stream_records(
    payloads_by_batch: dict[int, list], first_id: int = 1
) -> list[dict]:
    """Build records with sequential IDs. Dicts are serialized to JSON; strings and nulls pass through."""
    batch_payloads = [
        (batch_id, payload)
        for batch_id, payloads in payloads_by_batch.items()
        for payload in payloads
    ]
    return [
        {
            "record_id": record_id,
            "batch_id": batch_id,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for record_id, (batch_id, payload) in enumerate(batch_payloads, start=first_id)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality values so ties, duplicates and nulls are common."""
    return _EdgeCaseGenerator(random.Random(seed)).tables()


def generate_skewed_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case tables with most results in one series and most deliveries for one analysis."""
    tables = generate_edge_case_tables(seed)
    rng = random.Random(seed)
    for row_id in range(1000, 7000):
        sampled_at = parse_utc("2022-01-01") + timedelta(hours=rng.randrange(30_000))
        measure = rng.choice([rng.gauss(20, 0.01)] * 30 + [None, 2000.0])
        reading = {"date_prelevement": sampled_at, "resultat_numerique": measure}
        tables["raw_results"].append(result(f"H{row_id}", **reading))
        text = rng.choice(["1", "1", "1", "2", None])
        tables["result_feed"].append(
            make_delivery(row_id, row_id % 3, resultat_alphanumerique=text)
        )
    return tables


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(_TABLE_COLUMNS[table_name]))


class _EdgeCaseGenerator:
    # The last two values sort differently by code point than by UTF-16 code unit.
    COMMUNES = (
        "45234",
        "45234",
        "01004",
        "2A004",
        " 45234",
        "a:b",
        "",
        "\uff21",
        "\U0001d400",
    )
    PARAMETERS = ("1340", "1340", "7102", "7103", "1340 ", "")
    NAMES = (
        "Régie",
        "RÉGIE",
        "Re\u0301gie",
        " Régie ",
        "Regie",
        "Régies",
        "\u00a0Régie",
        "",
        " ",
    )
    NETWORKS = ("N1", "N2", " N1", "45234", "", None)
    DEBITS = (
        "35 %",
        "12,5 %",
        "40%",
        "7.5  %",
        "5, %",
        " 5 %",
        "5 %\n",
        "n.c.",
        "",
        None,
    )
    FINITE = (0.0, -0.0, 0.1, 1.5, 1.5, 2.0, 2.00001, 3.0, 50.0, -1.0, 4000.0)
    MEASURES = (*FINITE, nan, inf, -inf, None)
    TEXTS = (
        "1,5",
        " 2 ",
        "2.0",
        "-1",
        "<0,05",
        ">300",
        "0",
        "1,",
        "3\n",
        "Clair",
        "",
        None,
    )
    BOUNDS = ("<=50 mg/L", "<= 1,5", ">=0.1 et <=2 u", ">=3")
    LIMITS = (*BOUNDS, "< 2.5", "<=x <=2", "annexe", "", None)
    INSTANTS = (
        "1969-12-31T23:59:59.999999",
        "2022-01-01",
        "2022-12-31T23:59:59.999999",
        "2023-01-01",
        "2023-01-01T00:00:00.000001",
        "2023-04-01T13:30",
        "2023-04-01T14:30",
        "2023-12-31T23:59:59.999999",
        "2024-01-01",
        "2024-01-02",
        "2024-02-29T12:00",
        "2024-04-03",
        "2025-01-01",
        "2025-02-28T12:00",
    )
    DATE_TEXTS = (
        "2024-02-29",
        "2023-06-01T10:00:00",
        "2023-06-01T00:30:00.1234567+05:45",
        "2023-12-31T23:00:00-03:30",
        "2023-02-29",
        "2023-06-01T24:00:00Z",
        "2023-06-01 10:00:00",
        "2023-6-1",
        " ",
        "",
        None,
    )
    DEPARTURES = (
        {"extra": None},
        {"Code_Commune": "45234"},
        {"code_commune": 45234},
        {"code_commune": "01004"},
        {"code_parametre": None},
        {"reference_analyse": None},
        {"reference_analyse": 1},
        {"reference_analyse": "1"},
        {"resultat_numerique": "3.5"},
        {"resultat_numerique": True},
        {"resultat_numerique": 7},
        {"resultat_numerique": 1e-30},
        {"nom_moa": {"nom": "x"}},
        {"nom_moa": 'a "quote",\na break and a \\'},
        {"date_prelevement": 20230601},
        {"reseaux": None},
        {"reseaux": []},
        {"reseaux": "[]"},
        {"reseaux": {"code": "N1", "other": 1}},
        {"reseaux": [None, {}]},
        {"reseaux": ["N1", {"zone": "x"}]},
        {"reseaux": [[{"zone": "x"}]]},
        {"reseaux": [{"debit": 35}]},
    )

    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.pick = rng.choice

    def tables(self) -> dict[str, list[dict]]:
        results = [self.result() for _ in range(1500)]
        results += [
            self.result() | {"code_prelevement": f"lone {i}"} for i in range(40)
        ]
        feed = [
            self.result()
            | {
                "delivery_id": delivery_id,
                "received_at": parse_utc(self.pick(self.INSTANTS)),
            }
            for delivery_id in range(500)
        ]
        payloads_by_batch = {batch_id: self.payloads() for batch_id in range(1, 60)}
        batches = [
            batch(batch_id, self.pick([len(payloads)] * 5 + [2, None]), *self.request())
            for batch_id, payloads in payloads_by_batch.items()
            if batch_id % 10
        ]
        attempts = [
            attempt for extract_id in range(70) for attempt in self.attempts(extract_id)
        ]
        return {
            "raw_results": results + results[:100],
            "result_feed": feed + feed[::7],
            "narrow_results": [
                self.result() | {"date_prelevement": self.pick(self.DATE_TEXTS)}
                for _ in range(80)
            ],
            "extract_runs": [
                extract(extract_id, *self.request()) for extract_id in range(2, 72)
            ],
            "api_pages": make_responses(*attempts),
            "record_batches": batches,
            "wire_records": make_stream_records(payloads_by_batch),
            "commune_networks": [self.listing() for _ in range(60)],
        }

    def rarely(self, one_in: int = 10) -> bool:
        return self.chance.randrange(one_in) == 0

    def maybe(self, choices):
        return None if self.rarely() else self.pick(choices)

    def request(self) -> tuple[str, int]:
        return self.pick(self.COMMUNES[:4]), self.pick([0, 1, 2])

    def result(self) -> dict:
        timestamp_str = self.maybe(self.INSTANTS)
        networks = [self.entry() for _ in range(self.pick([0, 1, 1, 3]))]
        return {name: self.maybe(self.NAMES) for name in TEXT_FIELDS} | {
            "reference_analyse": self.maybe(
                ["", " A1", *(f"A{i}" for i in range(700))]
            ),
            "code_prelevement": self.maybe(["", *(f"S{i}" for i in range(50))]),
            "code_departement": self.maybe(["45", "01", "all", ""]),
            "code_commune": self.maybe(self.COMMUNES),
            "code_parametre": self.maybe(self.PARAMETERS),
            "code_unite": self.maybe(["U1"] * 5 + [""]),
            "code_type_parametre": self.maybe(["N", "O", "n"]),
            "date_prelevement": timestamp_str and parse_utc(timestamp_str),
            "resultat_numerique": self.pick(self.MEASURES),
            "resultat_alphanumerique": self.pick(self.TEXTS),
            "limite_qualite_parametre": self.pick(self.LIMITS),
            "reference_qualite_parametre": self.pick(self.LIMITS),
            "reseaux": self.maybe([networks]),
            **{
                name: self.pick([*"NCCDSc", ""] + [None] * 20)
                for name in VERDICT_COLUMNS
            },
        }

    def entry(self) -> dict | None:
        field_choices = (self.NETWORKS, (*self.NAMES, None), self.DEBITS)
        return self.maybe(
            [dict(zip(("code", "nom", "debit"), map(self.pick, field_choices)))]
        )

    def listing(self) -> dict:
        return {
            "code_commune": self.maybe([*self.COMMUNES[2:], "X1", "X2", "X3"]),
            "code_reseau": self.pick([*self.NETWORKS[1:], "N8", "N9"]),
            "annee": self.maybe([2023, 2024, 2026]),
        }

    def element(self, allow_invalid: bool) -> object:
        reference = f"A{self.chance.randrange(700)}"
        valid_record = record(
            reference, resultat_numerique=self.pick([1.5, 50.0, None])
        )
        if not allow_invalid or self.rarely(3):
            return valid_record
        if self.rarely(6):
            return self.pick(
                [
                    None,
                    0,
                    [],
                    [valid_record],
                    "indisponible",
                    json.dumps(valid_record),
                    {},
                ]
            )
        if self.rarely(4):
            return valid_record | {"date_prelevement": self.pick(self.DATE_TEXTS)}
        fields = list((valid_record | self.pick(self.DEPARTURES)).items())
        return dict(self.chance.sample(fields, 28) if self.rarely(4) else fields)

    def elements(self) -> list:
        allow_invalid = self.rarely(2)
        return [self.element(allow_invalid) for _ in range(self.pick([0, 1, 1, 2, 5]))]

    def payloads(self) -> list[str | None]:
        json_options = {"indent": self.pick([None, 1]), "ensure_ascii": self.rarely(2)}
        json_strings = [
            json.dumps(element, **json_options) for element in self.elements()
        ]
        return [self.broken(text) if self.rarely(15) else text for text in json_strings]

    def broken(self, text: str) -> str | None:
        return self.pick(
            [None, "", text[:-1], text + text, text + "]}", "<html></html>"]
        )

    def attempts(self, number: int) -> Iterable[tuple]:
        n_pages = self.pick([1, 1, 2, 4])
        for page_number in range(1, n_pages + 1):
            for _ in range(self.pick([1] * 8 + [0, 2])):
                last_page_links = [None, None, None, "", "p1"]
                next_url = (
                    f"p{page_number + 1}"
                    if page_number < n_pages
                    else self.pick(last_page_links)
                )
                next_url = (
                    self.pick([f"p{page_number + 2}", f"p{page_number}", 2])
                    if self.rarely(15)
                    else next_url
                )
                body = page(
                    self.elements(),
                    next_url,
                    count=self.pick([1, 2, 5, "2", 2.5, None]),
                )
                invalid_bodies = [
                    self.broken(body),
                    '{"data": []}',
                    '{"next": null, "data": {}}',
                    "[]",
                ]
                status = (
                    self.pick([None, 400, 500])
                    if self.rarely(15)
                    else self.pick([200, 399])
                )
                response_body = self.pick(invalid_bodies) if self.rarely(12) else body
                yield number, f"p{page_number}", status, response_body
