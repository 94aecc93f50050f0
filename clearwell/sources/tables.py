"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from clearwell.schema import RESULT_SCHEMA
from clearwell.session import allow_duplicate_json_keys

_RESULT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RESULT_SCHEMA
)

SCHEMAS = {
    "raw_results": _RESULT_DDL,
    "result_feed": f"delivery_id bigint, received_at timestamp, {_RESULT_DDL}",
    "narrow_results": (
        "reference_analyse string, code_commune string, code_parametre string, "
        "date_prelevement string, resultat_numerique double, code_unite string, "
        "reseaux array<struct<nom:string,code:string>>"
    ),
    "extract_runs": (
        "extract_id bigint, code_commune string, code_parametre string, page_size int, "
        "started_at timestamp, first_url string"
    ),
    "api_pages": (
        "response_id bigint, extract_id bigint, url string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "record_batches": (
        "batch_id bigint, code_commune string, code_parametre string, expected_rows bigint, "
        "landed_at timestamp"
    ),
    "wire_records": "record_id bigint, batch_id bigint, payload string",
    "commune_networks": (
        "code_commune string, nom_commune string, nom_quartier string, code_reseau string, "
        "nom_reseau string, debut_alim string, annee int"
    ),
}

# Tables that contain JSON text, mapped to their row ID column.
_JSON_TABLES = {"api_pages": "response_id", "wire_records": "record_id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if name not in _JSON_TABLES:
        return df
    allow_duplicate_json_keys(spark)
    return ensure_parallelism(df, _JSON_TABLES[name])


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan only if it has too few partitions for the available cores.

    Input splits are based on compressed size, and a few compressed megabytes can take seconds to
    parse or rewrite.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, partition_key)
        if df.rdd.getNumPartitions() * 2 < n_cores
        else df
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate the schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a streaming file source."""
    if name in _JSON_TABLES:
        allow_duplicate_json_keys(spark)
    # The default maxFileAge would ignore files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # A literal streaming path must be a folder, whereas a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
