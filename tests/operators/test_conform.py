import pytest

from clearwell.operators.conform import SchemaMismatchError, conform, require_types
from clearwell.schema import RESULT_SCHEMA
from tests.compare import collect_sorted_rows
from tests.samples import parse_utc


def test_matches_columns_and_nested_fields_by_name(spark):
    df = spark.createDataFrame(
        [([("BOURG", "N1"), None], 3, "2020-01-01T01:00:00+01:00"), (None, None, "")],
        "reseaux array<struct<nom:string,code:string>>, resultat_numerique int, "
        "date_prelevement string",
    )
    conformed_df = conform(df, RESULT_SCHEMA)
    assert conformed_df.schema.simpleString() == RESULT_SCHEMA.simpleString()
    assert collect_sorted_rows(
        conformed_df, "resultat_numerique", "date_prelevement", "nom_uge", "reseaux"
    ) == [
        (None, None, None, []),
        (3.0, parse_utc("2020-01-01"), None, [("N1", "BOURG", None), None]),
    ]


def test_treats_timestamp_ntz_as_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2020-06-01 12:00:00.5' AS date_prelevement")
    assert collect_sorted_rows(conform(df, RESULT_SCHEMA), "date_prelevement") == [
        (parse_utc("2020-06-01T12:00:00.5"),)
    ]


@pytest.mark.parametrize(
    ("column", "message"),
    [
        ("1 AS extra", "outside the schema: extra"),
        (
            "array(named_struct('zone', 'x')) AS reseaux",
            "outside the schema: reseaux.zone",
        ),
        ("'3.5' AS resultat_numerique", "resultat_numerique is string"),
        ("1004 AS code_commune", "code_commune is int"),
    ],
)
def test_rejects_unknown_fields_and_incompatible_types(spark, column, message):
    with pytest.raises(SchemaMismatchError, match=message):
        conform(spark.sql(f"SELECT {column}"), RESULT_SCHEMA)


def test_invalid_date_fails_job(spark):
    with pytest.raises(Exception, match="date_prelevement is not ISO-8601: soon"):
        conform(spark.sql("SELECT 'soon' AS date_prelevement"), RESULT_SCHEMA).collect()


def test_require_types_validates_column_presence_and_type(spark):
    df = spark.sql("SELECT float(1) AS resultat_numerique, array('N1') AS reseaux")
    require_types(df, RESULT_SCHEMA, ["resultat_numerique"])
    with pytest.raises(SchemaMismatchError, match="reseaux is array of string"):
        require_types(df, RESULT_SCHEMA, ["reseaux"])
    with pytest.raises(SchemaMismatchError, match="date_prelevement is absent"):
        require_types(df, RESULT_SCHEMA, ["date_prelevement"])
