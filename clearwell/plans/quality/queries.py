"""Read-only data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull

from clearwell.functions.times import parse_instant
from clearwell.operators import census, checks, profile, sketches
from clearwell.operators.joins import join_skewed
from clearwell.operators.records import validate_and_parse_records
from clearwell.operators.rows import union_with_label, where_equal
from clearwell.plans.quality import batches, rules, stored
from clearwell.schema import (
    COMMUNE,
    DEFAULT_COMMUNE,
    DEFAULT_PARAMETER,
    MEASURE,
    NETWORKS,
    PARAMETER,
    REFERENCE,
    RESULT_SCHEMA,
    SAMPLE,
    SAMPLED_AT,
    SCOPE_KEYS,
    TEXT_FIELDS,
    UNIT,
)
from clearwell.sources.tables import read_with_inferred_schema, read_table

_RESULT_TABLES = ("raw_results", "result_feed", "narrow_results")


def raw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored types, then return the row count, analysis count and date range."""
    return stored.validate_load(
        read_with_inferred_schema(spark, data_dir, "raw_results")
    )


def raw_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality summary of the raw table."""
    return stored.profile_table(
        read_with_inferred_schema(spark, data_dir, "raw_results")
    )


def scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, duplicate counts and date coverage per commune and parameter."""
    return stored.profile_scopes(read_table(spark, data_dir, "raw_results"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate analysis references with their version and scope counts."""
    return stored.find_duplicate_references(read_table(spark, data_dir, "raw_results"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each results table."""
    tables = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in _RESULT_TABLES
    }
    shapes = {name: df.agg(*profile.shape(df)) for name, df in tables.items()}
    return union_with_label(shapes, "table_name")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by analysis reference in each results table."""
    n_duplicates = profile.duplicate_count(REFERENCE).alias("n_duplicates")
    counts = {
        name: read_table(spark, data_dir, name).agg(n_duplicates)
        for name in _RESULT_TABLES
    }
    return union_with_label(counts, "table_name")


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each results table's date range and its count of rows without a valid date."""
    dates_by_table = {
        name: read_table(spark, data_dir, name).select(SAMPLED_AT)
        for name in _RESULT_TABLES
    }
    unparsed_df = dates_by_table["narrow_results"]
    dates_by_table["narrow_results"] = unparsed_df.withColumn(
        SAMPLED_AT, parse_instant(SAMPLED_AT)
    )
    coverage_by_table = {
        name: df.agg(*profile.time_coverage(SAMPLED_AT))
        for name, df in dates_by_table.items()
    }
    return union_with_label(coverage_by_table, "table_name")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw table, including columns with none."""
    return profile.null_counts(read_table(spark, data_dir, "raw_results"))


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw table's incomplete columns by missing value count, highest first."""
    return profile.null_ranking(read_table(spark, data_dir, "raw_results"))


def null_counts_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per parameter, since they are expected for some parameters only."""
    counts_df = profile.null_counts(
        read_table(spark, data_dir, "raw_results"), [PARAMETER]
    )
    missing_share = col("n_missing") / col("n_rows")
    return counts_df.drop("n_missing_total").withColumn("missing_share", missing_share)


def numeric_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid measures and return the range of valid ones, per parameter and unit."""
    results_df = read_table(spark, data_dir, "raw_results")
    return profile.profile_numeric_column(results_df, MEASURE, [PARAMETER, UNIT])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct commune codes and parameter codes in the raw table."""
    return profile.get_distinct_values(
        read_table(spark, data_dir, "raw_results"), SCOPE_KEYS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of all string columns in one scan, without shuffling their values."""
    return sketches.approx_cardinalities(
        read_table(spark, data_dir, "raw_results"), TEXT_FIELDS
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and names that make up at least 1% of their column and can cause data skew."""
    columns = (*SCOPE_KEYS, SAMPLE, REFERENCE, "nom_distributeur")
    frequent_df = sketches.find_frequent_values(
        read_table(spark, data_dir, "raw_results"), columns, 0.01
    )
    return frequent_df.withColumnRenamed("n_rows", "approx_rows")


def table_checks(
    spark: SparkSession, data_dir: str, batch: int | None = None
) -> DataFrame:
    """Run the structural checks on each results table and the full suite on one parsed batch.

    The batch's valid records are checked against its requested scope and expected row count.
    ``batch`` defaults to the latest batch of the default scope.
    """
    tables = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in _RESULT_TABLES
    }
    reports = {
        name: checks.run_checks(df, stored.build_structural_checks(df))
        for name, df in tables.items()
    }
    default_scope = {COMMUNE: DEFAULT_COMMUNE, PARAMETER: DEFAULT_PARAMETER}
    batch_filter = default_scope if batch is None else {"batch_id": batch}
    requests_df = where_equal(
        read_table(spark, data_dir, "record_batches"), batch_filter
    )
    if request := requests_df.orderBy(desc("landed_at"), desc("batch_id")).first():
        records_df = read_table(spark, data_dir, "wire_records")
        parsed_df = validate_and_parse_records(
            records_df.filter(col("batch_id") == request.batch_id), RESULT_SCHEMA, []
        )
        valid_df = parsed_df.filter(isnull("reason")).select(*RESULT_SCHEMA.names)
        suite = stored.build_structural_checks(valid_df)
        suite += stored.build_request_checks(
            request[COMMUNE], request[PARAMETER], request.expected_rows
        )
        reports["batch"] = checks.run_checks(valid_df, suite)
    elif batch is not None:
        raise LookupError(f"there is no batch {batch}")
    return union_with_label(reports, "dataset")


def batch_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched batch's pass/fail flags for size, keys, scope and value types."""
    return batches.evaluate_checks(_load_batch_profile(spark, data_dir))


def batch_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and expected values for each batch and check."""
    return batches.build_check_report(_load_batch_profile(spark, data_dir))


def batch_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each batch's shape, duplicates, missing values, codes, dates and network arrays."""
    return batches.summary(_load_batch_profile(spark, data_dir))


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys of the JSON records and of their network entries by JSON type."""
    return census.field_census(read_table(spark, data_dir, "wire_records"), [NETWORKS])


def value_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON types of each record's measure, date and networks fields."""
    records_df = read_table(spark, data_dir, "wire_records")
    return census.get_field_types(
        records_df, [MEASURE, SAMPLED_AT, NETWORKS], keep=["record_id"]
    )


def type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by the JSON type of their networks field, which should be an array."""
    return census.count_field_types(
        read_table(spark, data_dir, "wire_records"), NETWORKS
    )


def envelope_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level keys of API responses by HTTP status."""
    pages_df = read_table(spark, data_dir, "api_pages")
    counts_df = census.profile_top_level_keys(pages_df, "body", by=["http_status"])
    return counts_df.withColumnRenamed("count", "n_responses")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that were added, were removed or changed type in each batch."""
    drift_df = census.schema_drift(
        read_table(spark, data_dir, "wire_records"), RESULT_SCHEMA, "batch_id"
    )
    landing_times_df = read_table(spark, data_dir, "record_batches").select(
        "batch_id", "landed_at"
    )
    joined_df = join_skewed(drift_df, landing_times_df, ["batch_id"])
    return joined_df.select("batch_id", "field", "drift", "landed_at", "n_records")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the required columns of the raw table and the feed for missing values."""
    reports = {
        name: rules.count_missing_required_values(read_table(spark, data_dir, name))
        for name in ("raw_results", "result_feed")
    }
    return union_with_label(reports, "table_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the communes and networks that have results but are not in the network listing."""
    return rules.find_unlisted_codes(
        read_table(spark, data_dir, "raw_results"),
        read_table(spark, data_dir, "commune_networks"),
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values outside the accepted set for each categorical column."""
    return checks.find_unaccepted_values(
        read_table(spark, data_dir, "raw_results"), rules.ACCEPTED_VALUES
    )


def check_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each business rule."""
    return checks.run_checks(
        read_table(spark, data_dir, "raw_results"), rules.build_row_checks()
    )


def check_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose measure does not match the number in their result text."""
    return rules.find_measure_mismatches(read_table(spark, data_dir, "raw_results"))


def check_sample_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List samples whose analyses have conflicting dates, communes or verdicts."""
    results_df = read_table(spark, data_dir, "raw_results")
    return checks.find_conflicting_values(
        results_df, SAMPLE, rules.SAMPLE_LEVEL_COLUMNS
    )


def similar_actor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the distributor names that differ by one character, as candidates for merging."""
    return rules.find_likely_typos(
        read_table(spark, data_dir, "raw_results"), "nom_distributeur"
    )


def _load_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.profile_batches(
        read_table(spark, data_dir, "record_batches"),
        read_table(spark, data_dir, "wire_records"),
    )
