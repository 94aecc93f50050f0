"""Persisted data quality results for extracts, and an optional quality gate for ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from clearwell.functions.expressions import is_true
from clearwell.operators.checks import Check
from clearwell.operators.records import rejection_reason
from clearwell.plans.quality.batches import (
    build_batch_checks,
    profile_batches,
    build_check_report,
    summary,
)
from clearwell.schema import RESULT_SCHEMA
from clearwell.storage.scratch import materialize
from clearwell.storage.warehouse import Transaction

REVIEW_CHECKS = "review_checks"
REVIEW_SUMMARIES = "review_summaries"

# The commune and parameter checks share one rejection reason. A non-numeric measure fails the
# schema check first, so the numeric check is never reported as the reason.
_REJECTION_REASONS = {"commune": "scope", "parametre": "scope"}


def store_review(
    batches_df: DataFrame, records_df: DataFrame, transaction: Transaction
) -> DataFrame:
    """Store check results and a summary for each extract (passed as a batch); return the results."""
    return _upsert_review(
        materialize(profile_batches(batches_df, records_df)),
        build_batch_checks(),
        transaction,
    )


def apply_quality_gate(
    batches_df: DataFrame, records_df: DataFrame, transaction: Transaction
) -> DataFrame:
    """Run a schema check followed by the batch checks, and store the results.

    Return each extract's first rejection reason as ``refusal``, or null if all checks pass.
    """
    reason = rejection_reason(RESULT_SCHEMA, col("members"))
    schema_counters = {"n_misfits": is_true(reason != "bad_date")}
    profile_df = materialize(profile_batches(batches_df, records_df, schema_counters))
    checks = [Check("schema", col("n_misfits")), *build_batch_checks()]
    _upsert_review(profile_df, checks, transaction)

    def reason_if_failed(check: Check) -> Column:
        return when(~check.passed(), _REJECTION_REASONS.get(check.name, check.name))

    first_failure = coalesce(*map(reason_if_failed, checks))
    return profile_df.select("batch_id", first_failure).toDF("extract_id", "refusal")


def _upsert_review(
    profile_df: DataFrame, checks: list[Check], transaction: Transaction
) -> DataFrame:
    def upsert(table: str, df: DataFrame) -> DataFrame:
        by_extract_df = df.withColumnRenamed("batch_id", "extract_id")
        return transaction.upsert(table, by_extract_df, ["extract_id"])

    upsert(REVIEW_SUMMARIES, summary(profile_df))
    return upsert(REVIEW_CHECKS, build_check_report(profile_df, checks))
