"""Labels for the nine measures without a guideline, based on quintiles of each station's history.

A table of *cut points* has one row per station and, for each measure, an array ``<measure>_cuts``
of the four quintile boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import ArrayType

from airloom.functions.labels import quantile_label
from airloom.functions.numeric import finite
from airloom.guidelines import QUANTILE_PROBABILITIES
from airloom.operators.joins import Lookup
from airloom.operators.quantiles import exact_quantiles
from airloom.plans.readings import pivot_measures, filter_non_null_station_ids
from airloom.schema import DOUBLE, READING_KEY, RELATIVE_MEASURES, TEXT, table

CUT_POINTS_SCHEMA = table(
    stationid=TEXT, **{f"{name}_cuts": ArrayType(DOUBLE) for name in RELATIVE_MEASURES}
)
PROBABILITIES = list(QUANTILE_PROBABILITIES.values())
RANK_ERROR = 0.01


def station_quantiles(
    readings: DataFrame, measures: Sequence[str] = RELATIVE_MEASURES
) -> DataFrame:
    """Compute the value count ``n`` and the exact ``q20`` to ``q80`` per station and measure."""
    return _expand_cut_points(_compute_exact_quantiles(readings, measures))


def compute_exact_cut_points(readings: DataFrame) -> DataFrame:
    """Compute exact cut points over all non-null values of each station."""
    quantiles = _compute_exact_quantiles(readings, RELATIVE_MEASURES)
    return pivot_measures(quantiles, col("quantiles"), RELATIVE_MEASURES, "_cuts")


def estimate_cut_points(
    readings: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate cut points of finite values within ``rank_error``, with counts in ``<measure>_n``.

    Uses a single pass and a bounded-size sketch per station, regardless of cardinality.
    """
    # Reserve half of the error budget for rank rounding in small groups.
    accuracy = round(2 / rank_error)
    probabilities = lit(PROBABILITIES)
    aggregates = []
    for name in RELATIVE_MEASURES:
        value = finite(name)
        aggregates.append(
            percentile_approx(value, probabilities, accuracy).alias(f"{name}_cuts")
        )
        aggregates.append(count(value).alias(f"{name}_n"))
    return filter_non_null_station_ids(readings).groupBy("stationid").agg(*aggregates)


def approx_station_quantiles(
    readings: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Approximate :func:`station_quantiles` for the measures that have finite values."""
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(f"{name}_n").alias("n"),
            col(f"{name}_cuts").alias("quantiles"),
        )
        for name in RELATIVE_MEASURES
    ]
    cut_points = estimate_cut_points(readings, rank_error)
    quantiles = cut_points.select("stationid", inline(array(*measure_structs)))
    return _expand_cut_points(quantiles.filter(col("n") > 0))


def relative_label_columns(
    value_fn: Callable[[str], Column] = col,
) -> dict[str, Column]:
    """Build the nine label expressions for rows already joined to their station's cut points."""
    return {
        f"{name}_label": quantile_label(value_fn(name), f"{name}_cuts")
        for name in RELATIVE_MEASURES
    }


def quantile_labels(
    readings: DataFrame, cut_points: DataFrame | None = None
) -> DataFrame:
    """Compute each reading's nine labels from exact or previously saved cut points.

    New readings shift a station's cut points, which can change historical labels. Pass saved
    ``cut_points`` to keep the labels stable.
    """
    cut_points = (
        compute_exact_cut_points(readings) if cut_points is None else cut_points
    )
    return _apply_labels(readings, cut_points, relative_label_columns())


def approx_quantile_labels(
    readings: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Label each reading's finite values using approximate cut points."""
    cut_points = estimate_cut_points(readings, rank_error)
    return _apply_labels(readings, cut_points, relative_label_columns(finite))


def _compute_exact_quantiles(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    # Encode measures by index to keep rows small while counting and ranking values.
    indexed_values = posexplode_outer(array(*measures)).alias("measure", "value")
    values_df = filter_non_null_station_ids(readings).select(
        "stationid", indexed_values
    )
    quantiles = exact_quantiles(values_df, ["stationid", "measure"], PROBABILITIES)
    return quantiles.withColumn("measure", get(lit(list(measures)), "measure"))


def _expand_cut_points(quantiles: DataFrame) -> DataFrame:
    quantile_cols = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(QUANTILE_PROBABILITIES)
    )
    return quantiles.select("stationid", "measure", "n", *quantile_cols)


def _apply_labels(
    readings: DataFrame, cut_points: DataFrame, labels: dict[str, Column]
) -> DataFrame:
    joined_df = Lookup(cut_points, ["stationid"]).attach(readings)
    return joined_df.withColumns(labels).select(
        *READING_KEY, *RELATIVE_MEASURES, *labels
    )
