"""Tests for models, checked against exact solutions, synthetic ground truth and held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from airloom import schema
from airloom.models import (
    forecasts,
    imputation,
    pollutant_mix,
    queries,
    weather_effects,
)
from airloom.models.station_types import cluster_station_profiles
from airloom.operators.factorization import fit_profiles
from airloom.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    load_finite_readings,
    make_df,
    load_station_prefectures,
    readings,
)


@pytest.fixture(params=["awkward_dir", "network_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def load_keyed_readings(data_dir, *measures):
    pdf = load_finite_readings(data_dir).dropna(
        subset=["stationid", "obsdate", *measures]
    )
    return pdf.assign(date=pdf.obsdate.dt.date, hour=pdf.obsdate.dt.hour)


def fit_ridge(design_matrix, target, num_penalised):
    """Fit ridge regression with an L2 penalty of 1 on the last ``num_penalised`` coefficients."""
    augmented_matrix = np.vstack(
        [design_matrix, np.eye(design_matrix.shape[1])[-num_penalised:]]
    )
    return np.linalg.lstsq(
        augmented_matrix, np.concatenate([target, np.zeros(num_penalised)])
    )[0]


def test_station_biases_match_exact_solution_within_tolerance(spark, data_dir):
    daily_means = (
        load_keyed_readings(data_dir, "pm25")
        .groupby(["stationid", "date"], as_index=False)
        .pm25.mean()
    )
    expected = {}
    for prefecture, group in daily_means.groupby(
        daily_means.stationid.map(load_station_prefectures(data_dir))
    ):
        station_dummies = pd.get_dummies(group.stationid)
        design_matrix = np.hstack([pd.get_dummies(group.date), station_dummies]).astype(
            float
        )
        biases = fit_ridge(design_matrix, group.pm25, station_dummies.shape[1])[
            -station_dummies.shape[1] :
        ]
        for stationid, bias in zip(station_dummies, biases):
            days_reported = station_dummies[stationid].sum()
            expected[stationid] = (
                prefecture,
                days_reported,
                pytest.approx(bias, abs=0.01),
            )
    actual = queries.station_bias_estimates(spark, data_dir).collect()
    assert {row.stationid: row[1:] for row in actual} == expected


def test_station_regressions_match_exact_solution(spark, data_dir):
    expected = {}
    for stationid, group in load_keyed_readings(
        data_dir, "no2", "ws", "temp", "hum"
    ).groupby("stationid"):
        is_peak_hour = group.hour.isin([7, 8, 9, 17, 18, 19])
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.ws, group.temp, group.hum, is_peak_hour]
        )
        coefficients = fit_ridge(design_matrix, group.no2, 4)
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - group.no2) ** 2))
        if len(group) >= 48:
            expected[stationid] = pytest.approx(
                (len(group), *coefficients, rmse), rel=1e-7, abs=1e-12
            )
    actual = queries.station_weather_regression(spark, data_dir).collect()
    assert {row.stationid: row[1:] for row in actual} == expected


def test_constant_features_have_zero_slope(spark):
    constant_features = {"obsdate": timestamp_at(0), "temp": 0.1, "hum": 70.3}
    df = readings(
        spark, ({"no2": n / 1000, "ws": n, **constant_features} for n in range(50))
    )
    fitted = weather_effects.fit_station_weather_regression(df).first()
    assert (fitted.temp_slope, fitted.hum_slope, fitted.peak_slope) == (0, 0, 0)


def test_pca_components_match_leading_eigenvectors(spark, network_dir):
    complete_pdf = load_finite_readings(network_dir)[list(schema.POLLUTANTS)].dropna()
    eigenvalues, eigenvectors = np.linalg.eigh(complete_pdf.corr())
    components_pdf = to_pandas(queries.pollutant_components(spark, network_dir))
    assert len(components_pdf) == 33 and set(components_pdf.n) == {len(complete_pdf)}
    for component, group in components_pdf.groupby("component"):
        loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        assert dict(zip(group.pollutant, group.loading)) == pytest.approx(
            dict(zip(complete_pdf, loadings))
        )
        assert group.variance_share.values == pytest.approx(
            eigenvalues[-component] / 11
        )


def test_pca_returns_no_components_if_a_pollutant_is_constant(spark, awkward_dir):
    assert queries.pollutant_components(spark, awkward_dir).isEmpty()


def test_clusters_converge_and_are_numbered_by_lowest_station_id(spark, data_dir):
    hourly_means = (
        load_keyed_readings(data_dir, "no2")
        .pivot_table("no2", "stationid", "hour")
        .dropna()
    )
    clusters_pdf = to_pandas(
        queries.station_profile_clusters(spark, data_dir)
    ).sort_values("stationid")
    profiles = np.stack(clusters_pdf.profile)
    assert list(clusters_pdf.stationid) == list(hourly_means.index)
    assert profiles == pytest.approx(
        hourly_means.div(hourly_means.mean(axis=1), axis=0).values
    )
    assert list(clusters_pdf.cluster_no.unique()) == [0, 1, 2, 3]
    centroids = np.stack(
        [
            profiles[clusters_pdf.cluster_no == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_no).all()
    assert clusters_pdf.distance.values == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize(
    ("peaks", "expected"),
    [
        ([2, 2, 9, 9, 2], [0, 0, 1, 1, 0]),
        ([1e3, 1.1, 1.0001, 1, 1, 1], [0, 1, 2, 3, 3, 3]),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_profiles(
    spark, peaks, expected
):
    rows = [
        {
            "stationid": str(index),
            "obsdate": timestamp_at(hour),
            "no2": peak if hour == 8 else 1,
        }
        for index, peak in enumerate(peaks)
        for hour in range(24)
    ]
    actual = (
        cluster_station_profiles(readings(spark, rows)).orderBy("stationid").collect()
    )
    assert [row.cluster_no for row in actual] == expected


def test_pm25_forecast_covers_all_eligible_station_days(spark, data_dir):
    daily_means = (
        load_keyed_readings(data_dir, "pm25")
        .groupby(["stationid", "date"])
        .pm25.mean()
        .to_dict()
    )
    expected = {
        (stationid, date): pytest.approx(
            (mean, daily_means[stationid, date - timedelta(1)])
        )
        for (stationid, date), mean in daily_means.items()
        if date.year >= 2024 and (stationid, date - timedelta(1)) in daily_means
    }
    actual = queries.pm25_next_day_forecast(spark, data_dir).collect()
    assert {row[:2]: row[2:4] for row in actual} == expected
    assert np.isfinite([row.predicted for row in actual]).all()


def test_pm25_forecast_outperforms_persistence_baseline(spark, network_dir):
    forecast_pdf = to_pandas(queries.pm25_next_day_forecast(spark, network_dir))
    mae = (
        forecast_pdf[["predicted", "previous_mean"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted <= 0.9 * mae.previous_mean


def test_oxidant_forecast_covers_all_eligible_station_days(spark, data_dir):
    pdf = load_keyed_readings(data_dir, "ox")
    daily_maxima = pdf.pivot_table(
        "ox", ["stationid", "date"], pdf.hour >= 10, "max"
    ).dropna()
    expected = {
        key: (morning_max, later_max > 0.06)
        for key, morning_max, later_max in daily_maxima.itertuples()
    }
    actual = queries.oxidant_exceedance_forecast(spark, data_dir).collect()
    assert {row[:2]: row[2:4] for row in actual} == {
        key: values for key, values in expected.items() if key[1].year >= 2024
    }
    assert all(0 <= row.probability <= 1 for row in actual)


def test_oxidant_forecast_meets_minimum_auc(spark, network_dir):
    pdf = to_pandas(queries.oxidant_exceedance_forecast(spark, network_dir))
    positive_scores, negative_scores = (
        pdf.probability[pdf.exceeded == label].values for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.85


@pytest.mark.parametrize(
    ("forecast", "since", "result"),
    [
        (forecasts.pm25_next_day_forecast, "2024-01-01 00:00", "predicted"),
        (forecasts.oxidant_exceedance_forecast, "2024-01-01 10:00", "probability"),
    ],
)
def test_forecasts_do_not_leak_future_data(spark, forecast, since, result):
    rng = np.random.default_rng(1)
    history_df = readings(
        spark,
        (
            {
                "obsdate": timestamp,
                "pm25": rng.uniform(0, 50),
                "ox": rng.uniform(0, 0.063),
            }
            for timestamp in pd.date_range("2023-11-01", "2024-01-05", freq="h")
        ),
    )
    is_future = col("obsdate") >= lit(since).cast(schema.TIMESTAMP_NTZ)
    perturbed_df = history_df.withColumns(
        {name: when(is_future, 900.0).otherwise(col(name)) for name in ("pm25", "ox")}
    )
    first_day_rows = [
        forecast(df).where("date = '2024-01-01'").first()
        for df in (history_df, perturbed_df)
    ]
    assert first_day_rows[0][result] == first_day_rows[1][result]


def test_models_use_fallbacks_without_training_data(spark):
    df = readings(
        spark,
        (
            {"obsdate": timestamp_at(h), "pm25": h, "ox": 1, "spm": 1}
            for h in (4, 12, 30)
        ),
    )
    assert forecasts.pm25_next_day_forecast(df).first().predicted == 8
    assert forecasts.oxidant_exceedance_forecast(df).first().probability == 0.5
    assert imputation.impute_pm25(df).first().pm25_estimate == 0


def test_models_fit_single_training_example(spark):
    days = [datetime(2023, 12, 30), datetime(2023, 12, 31), datetime(2024, 1, 1)]
    df = readings(spark, ({"obsdate": day, "pm25": 10, "spm": 0.02} for day in days))
    assert forecasts.pm25_next_day_forecast(df).first().predicted == pytest.approx(
        10, abs=1e-3
    )
    assert imputation.impute_pm25(df).first().pm25_estimate == pytest.approx(
        10, abs=1e-3
    )


def test_imputation_fills_missing_values_and_preserves_observed_values(spark, data_dir):
    result_pdf = to_pandas(queries.pm25_imputation(spark, data_dir))
    assert len(result_pdf) == load_finite_readings(data_dir).spm.count()
    assert (result_pdf.imputed == ~np.isfinite(result_pdf.pm25)).all()
    assert (
        result_pdf.pm25_filled
        == result_pdf.pm25.mask(result_pdf.imputed, result_pdf.pm25_estimate)
    ).all()
    assert np.isfinite(result_pdf.pm25_estimate).all()


def test_imputation_outperforms_median_baseline(spark, network_dir):
    observed_pdf = to_pandas(
        queries.pm25_imputation(spark, network_dir).where("NOT imputed")
    )
    train_pdf = observed_pdf[observed_pdf.obsdate < "2024"]
    test_pdf = observed_pdf[observed_pdf.obsdate >= "2024"]
    mae = (test_pdf.pm25_estimate - test_pdf.pm25).abs().mean()
    assert mae <= 0.5 * (train_pdf.pm25.median() - test_pdf.pm25).abs().mean()


def test_weather_normalisation_recovers_confounded_trend(spark):
    """Recover an emissions decline of 2 per year at a station where weakening winds raise the readings."""
    rng = np.random.default_rng(2)
    rows = [
        {"stationid": "no weather", "obsdate": timestamp_at(0), "pm25": 7},
        {"pm25": NAN},
    ]
    for stationid, yearly_change in (("falling", -2), ("steady", 0)):
        for day in range(4 * 365):
            ws = (5 - day / 400) * rng.lognormal(0, 0.4)
            pm25 = (30 + yearly_change * day / 365) * 4 / (1 + ws)
            rows.append(
                {
                    "stationid": stationid,
                    "obsdate": timestamp_at(24 * day),
                    "ws": ws,
                    "pm25": pm25,
                }
            )
    holidays_df = make_df(spark, schema.HOLIDAYS, [])
    trends_pdf = to_pandas(
        weather_effects.weather_normalised_trends(readings(spark, rows), holidays_df)
    )
    trends_by_station = dict(
        list(trends_pdf.sort_values("month_start").groupby("stationid"))
    )

    falling_pdf = trends_by_station["falling"]
    assert (
        falling_pdf.observed_mean.tail(12).mean()
        > falling_pdf.observed_mean.head(12).mean()
    )
    assert falling_pdf.trend_per_year.values == pytest.approx(-2, abs=0.4)
    assert trends_by_station["steady"].trend_per_year.values == pytest.approx(
        0, abs=0.4
    )
    assert trends_by_station["no weather"].normalised_mean.item() == pytest.approx(7)


def test_seasonality_is_not_reported_as_trend(spark):
    rows = [
        {
            "stationid": str(months),
            "obsdate": day,
            "pm25": 20 + 10 * np.cos(day.dayofyear / 58.13),
        }
        for months in (6, 18, 48)
        for day in pd.date_range("2021-01-01", periods=30 * months)
    ]
    holidays_df = make_df(spark, schema.HOLIDAYS, [])
    trends_df = weather_effects.weather_normalised_trends(
        readings(spark, rows), holidays_df
    )
    zero_trend = pytest.approx(0, abs=0.05)
    trends_by_station = dict(trends_df.select("stationid", "trend_per_year").collect())
    assert trends_by_station == {"6": None, "18": zero_trend, "48": zero_trend}


def test_fit_profiles_converges_or_raises(spark, small_dir):
    concentrations = load_finite_readings(small_dir)[list(pollutant_mix.SPECIES)].clip(
        lower=0
    )
    df = spark.createDataFrame(concentrations / concentrations.mean()).coalesce(1)
    tracers = list(pollutant_mix.TRACERS.values())
    converged_profiles = fit_profiles(df, tracers, tolerance=1e-5)
    assert fit_profiles(df, tracers) == pytest.approx(converged_profiles, abs=0.005)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_profiles(df, tracers, max_passes=2)


def test_apportionment_recovers_synthetic_sources(spark):
    rng = np.random.default_rng(3)
    true_profiles = {
        "traffic": {"no": 0.01, "no2": 0.02, "co": 0.3, "pm25": 2},
        "industry": {"so2": 0.004, "nmhc": 0.1, "pm25": 3},
        "dust": {"spm": 0.03, "pm25": 10},
        "photochemical": {"ox": 0.03},
        "background": {"ch4": 1.9, "co": 0.2},
    }
    true_contributions = pd.DataFrame(
        rng.exponential(size=(2000, 5)), columns=list(true_profiles)
    )
    concentrations = true_contributions @ pd.DataFrame(true_profiles).fillna(0).T
    noisy_pdf = concentrations * rng.lognormal(0, 0.05, concentrations.shape)
    measured_pdf = noisy_pdf.mask(rng.random(concentrations.shape) < 0.02)
    rows = [
        {"obsdate": timestamp_at(n), **row}
        for n, row in enumerate(measured_pdf.to_dict("records"))
    ]
    readings_df = readings(spark, [*rows, {"obsdate": timestamp_at(9000), "pm25": NAN}])

    profiles_df = pollutant_mix.fit_source_profiles(readings_df)
    shares = to_pandas(profiles_df).pivot(
        index="source", columns="pollutant", values="share"
    )
    assert shares.sum(axis=1).values == pytest.approx(1)
    assert (shares.no2.idxmax(), shares.nmhc.idxmax()) == ("traffic", "industry")
    result_pdf = to_pandas(
        pollutant_mix.apportion_sources(readings_df, profiles_df).orderBy("obsdate")
    )
    assert result_pdf.iloc[-1, 2:].isna().all()
    contributions = result_pdf[list(true_profiles)][:-1]
    assert (contributions >= 0).all(axis=None) and (
        contributions.corrwith(true_contributions) > 0.9
    ).all()
    assert result_pdf.unexplained.median() < 0.1


def test_apportionment_preserves_all_readings(spark, awkward_dir):
    keys_df = queries.source_apportionment(spark, awkward_dir).select(
        *schema.READING_KEY
    )
    assert_same_rows(
        keys_df, read_table(spark, awkward_dir, "observations").select(keys_df.columns)
    )
