"""Check that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from clearwell.plans.analytics import queries as analytics
from clearwell.plans.quality import queries as quality
from clearwell.schema import TEXT_FIELDS
from tests.compare import collect_sorted_rows, run_sql

UTC_YEAR = "year(make_timestamp(epoch_us(date_prelevement)))"


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, folders):
    return folders[request.param]


def fetch_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    table = run_sql(data_dir, "SELECT * FROM raw_results")
    actual = collect_sorted_rows(quality.approx_column_cardinality(spark, data_dir))
    assert [name for name, *_ in actual] == sorted(TEXT_FIELDS)
    for name, non_null_count, estimate in actual:
        values = table[name].drop_null()
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = fetch_exact_rows(
        data_dir,
        f"""SELECT code_parametre, code_unite, {UTC_YEAR}, list_sort(list(resultat_numerique))
            FROM raw_results WHERE isfinite(resultat_numerique) GROUP BY ALL""",
    )
    groups = {group[:3]: group[3] for group in groups if None not in group}
    actual = collect_sorted_rows(analytics.approx_measure_quantiles(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for row in actual:
        values = groups[row[:3]]
        tolerance = 0.001 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_sample_in_both_tables_is_counted_once_per_grouping_set(spark, data_dir):
    rows = fetch_exact_rows(
        data_dir,
        f"""SELECT code_departement, {UTC_YEAR}, code_prelevement
            FROM (FROM raw_results UNION ALL BY NAME FROM result_feed)""",
    )
    groups = {}
    for department, year, sample in (row for row in rows if None not in row):
        for key in (
            ("departement_year", department, year),
            ("departement", department, None),
            ("year", None, year),
            ("total", None, None),
        ):
            groups.setdefault(key, []).append(sample)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(analytics.approx_sample_counts(spark, data_dir))
    }
    assert actual == {
        key: (len(samples), pytest.approx(len(set(samples)), rel=0.03))
        for key, samples in groups.items()
    }
