"""Tests that evaluate the models on held-out data or against a reference computation."""

from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from clearwell.plans.learning import forecast, profiles, queries, risk
from tests.compare import collect_sorted_rows, run_sql
from tests.samples import create_dataframe, result, parse_utc

SERIES_KEYS = ["code_commune", "code_parametre", "code_unite"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def readings(data_dir):
    sql = f"""SELECT DISTINCT reference_analyse, {", ".join(SERIES_KEYS)}, date_prelevement AS taken,
                     resultat_numerique AS measure
              FROM raw_results WHERE isfinite(measure)"""
    return run_sql(data_dir, sql).to_pandas().dropna(subset=[*SERIES_KEYS, "taken"])


def compute_medians(pdf, keys):
    return pdf.groupby(keys)["measure"].quantile(0.5, interpolation="lower")


def make_monthly_samples(get_verdict):
    """Build results for two communes sampled every 30 days for three years, starting in 2022."""
    return [
        result(
            code_prelevement=f"{commune}-{month:02}",
            code_commune=commune,
            date_prelevement=parse_utc("2022-01-15") + timedelta(days=30 * month),
            conformite_limites_bact_prelevement=get_verdict(commune, month),
        )
        for commune in ("dirty", "pure")
        for month in range(36)
    ]


def test_risk_ranks_failures_above_passes_on_held_out_data(spark, data_dir):
    predictions = queries.predict_nonconformity(spark, data_dir).toArrow().to_pandas()
    labels = run_sql(
        data_dir,
        """SELECT code_prelevement, coalesce(bool_or('N' IN (
                      conformite_limites_bact_prelevement, conformite_limites_pc_prelevement
                  )), false) AS label
           FROM raw_results WHERE code_prelevement IS NOT NULL GROUP BY ALL
           HAVING count(code_commune) > 0 AND min(date_prelevement) >= '2024-01-01 00:00:00+00'""",
    ).to_pandas()
    assert sorted(zip(predictions.code_prelevement, predictions.label)) == sorted(
        map(tuple, labels.values)
    )
    assert predictions.risk.between(0, 1).all()
    failed_scores, passed_scores = (
        predictions.risk[predictions.label == label].to_numpy() for label in (1, 0)
    )
    assert (failed_scores[:, None] > passed_scores).mean() > 0.72


def test_risk_has_no_target_leakage(spark):
    def compute_scores(last_verdict):
        def get_verdict(commune, month):
            return (
                last_verdict
                if month == 35
                else "N" if commune == "dirty" and month % 3 else "C"
            )

        df = create_dataframe(spark, "raw_results", make_monthly_samples(get_verdict))
        scored_df = risk.score_samples(df, parse_utc("2024-01-01"))
        return dict(collect_sorted_rows(scored_df, "code_prelevement", "risk"))

    scores_if_failed = compute_scores("N")
    scores_if_passed = compute_scores("C")
    assert scores_if_failed == pytest.approx(scores_if_passed)
    assert scores_if_failed["dirty-35"] > scores_if_failed["pure-35"]


def test_risk_is_low_but_nonzero_without_past_failures(spark):
    df = create_dataframe(spark, "raw_results", make_monthly_samples(lambda *_: "C"))
    scores = collect_sorted_rows(
        risk.score_samples(df, parse_utc("2024-01-01")), "risk"
    )
    assert scores and all(0 < score < 0.05 for (score,) in scores)


def test_forecast_outperforms_national_median_baseline(spark, data_dir, readings):
    forecasts = (
        queries.forecast_measures(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(SERIES_KEYS)
    )
    valid_readings = readings[readings.measure >= 0]
    history = valid_readings[valid_readings.taken < parse_utc("2025-01-01")]
    held_out = valid_readings[
        valid_readings.taken.between(
            parse_utc("2025-01-01"), parse_utc("2026-01-01"), inclusive="left"
        )
    ]
    actual = compute_medians(held_out, SERIES_KEYS)
    has_history = actual.index.isin(compute_medians(history, SERIES_KEYS).index)
    assert forecasts.actual.to_dict() == actual[has_history].to_dict()

    def sum_absolute_log_error(predicted):
        return np.abs(np.log1p(predicted) - np.log1p(forecasts.actual)).sum()

    baseline = forecasts.join(
        compute_medians(history, SERIES_KEYS[1:]), on=SERIES_KEYS[1:]
    ).measure
    assert np.isfinite(forecasts.predicted).all() and (forecasts.predicted >= 0).all()
    assert sum_absolute_log_error(forecasts.predicted) < 0.7 * sum_absolute_log_error(
        baseline
    )


def test_forecast_is_robust_to_100x_outlier(spark):
    measures = enumerate([10.0, 10.0, 1000.0, 10.0, 10.0, -1.0])
    df = create_dataframe(
        spark,
        "raw_results",
        [result(f"A{i}", resultat_numerique=value) for i, value in measures],
    )
    assert collect_sorted_rows(forecast.forecast(df), "predicted") == [
        (pytest.approx(10.0),)
    ]


def test_backtest_excludes_target_year_from_training(spark):
    values_by_date = {
        "2024-12-31T23:59:59": 4.0,
        "2025-01-01": 90.0,
        "2025-12-31": 70.0,
        "2026-01-01": 1.0,
    }
    rows = [
        result(date_prelevement=parse_utc(date_str), resultat_numerique=value)
        for date_str, value in values_by_date.items()
    ]
    rows += [
        *rows,
        result(code_commune="new in 2025"),
        result(resultat_numerique=np.nan),
    ]
    backtest_df = forecast.backtest(create_dataframe(spark, "raw_results", rows), 2025)
    assert collect_sorted_rows(backtest_df, "actual", "predicted") == [
        (70.0, pytest.approx(4.0))
    ]


def test_within_cluster_rank_variance_is_low(spark, data_dir, readings):
    clusters = queries.cluster_communes(spark, data_dir).toArrow().to_pandas()
    clusters = clusters.set_index("code_commune").sort_index()
    expected = (
        compute_medians(readings, SERIES_KEYS[:2])
        .unstack()[list(profiles.PROFILE_PARAMETERS)]
        .dropna()
    )
    assert list(clusters.index) == list(expected.index)
    assert (clusters.drop(columns="cluster").to_numpy() == expected.to_numpy()).all()

    ranks = expected.rank(method="max", pct=True)
    residuals = ranks - ranks.groupby(clusters.cluster).transform("mean")
    assert set(clusters.cluster) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.2 * (
        (ranks - ranks.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_recovers_synthetic_profiles_despite_invalid_rows(spark):
    rows = [
        result(
            code_commune=f"{level}-{replica}",
            code_parametre=code,
            resultat_numerique=measure,
        )
        for level, replica, code in product(
            range(5), range(8), profiles.PROFILE_PARAMETERS
        )
        for measure in (10.0**level, 10.0**level, np.inf, None)
    ]
    rows += [result(code_commune="incomplete"), result(code_commune=None)]
    clusters_df = profiles.cluster(create_dataframe(spark, "raw_results", rows))
    assert collect_sorted_rows(
        clusters_df, "code_commune", "median_7102", "cluster"
    ) == [
        (f"{level}-{replica}", 10.0**level, level)
        for level, replica in product(range(5), range(8))
    ]
