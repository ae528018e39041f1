"""Query entry points that run the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airloom.models import (
    bias,
    forecasts,
    imputation,
    pollutant_mix,
    station_types,
    weather_effects,
)
from airloom.sources.tables import read_table, read_tables


def station_bias_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's bias relative to its prefecture's daily PM2.5 level."""
    return bias.estimate_station_bias(
        *read_tables(spark, data_dir, "observations", "stations")
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their diurnal NO2 profile."""
    return station_types.cluster_station_profiles(
        read_table(spark, data_dir, "observations")
    )


def pm25_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily PM2.5 one day ahead, training before 2024 and testing from 2024 onward."""
    return forecasts.pm25_next_day_forecast(read_table(spark, data_dir, "observations"))


def oxidant_exceedance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict same-day oxidant exceedance probability at 10:00, training on data before 2024."""
    return forecasts.oxidant_exceedance_forecast(
        read_table(spark, data_dir, "observations")
    )


def pm25_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 from suspended particulate matter and other measures."""
    return imputation.impute_pm25(read_table(spark, data_dir, "observations"))


def station_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress NO2 on wind speed, temperature, humidity and peak hours for each station."""
    return weather_effects.fit_station_weather_regression(
        read_table(spark, data_dir, "observations")
    )


def weather_normalised_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather-normalised monthly NO2 and PM2.5 and their trends for each station."""
    readings, holidays = read_tables(spark, data_dir, "observations", "holidays")
    return weather_effects.weather_normalised_trends(readings, holidays)


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the 11 pollutants."""
    return pollutant_mix.fit_pollutant_pca(read_table(spark, data_dir, "observations"))


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit emission profiles for traffic, industry, dust, photochemical and background sources."""
    return pollutant_mix.fit_source_profiles(
        read_table(spark, data_dir, "observations")
    )


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each reading into non-negative contributions from the five emission sources."""
    return pollutant_mix.apportion_sources(read_table(spark, data_dir, "observations"))
