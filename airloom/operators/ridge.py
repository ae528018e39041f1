"""Per-group ridge regression from means and covariances aggregated in Spark.

Only these moments are shuffled, so groups can be of any size. Each group's small system of normal
equations is solved with a column expression.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float = 1.0,
    centred: bool = False,
) -> DataFrame:
    """Fit a model per group, minimizing squared errors plus ``penalty`` times the squared slopes.

    Features and target must be finite. Set ``centred`` if they have zero mean within each group:
    sums of products are then accurate and much faster than covariances. Returns the keys, ``n``,
    ``intercept``, the ``slopes`` array, and ``rmse`` excluding the penalty term.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive for every group to have one solution"
        )
    columns = [col(name) for name in (*features, target)]
    num_features = len(features)
    count = F.count("*")
    covariance_fn = (lambda a, b: F.sum(a * b) / count) if centred else covar_pop
    moments = df.groupBy(*keys).agg(
        count.alias("n"),
        array(*(avg(name) for name in features)).alias("input_means"),
        avg(target).alias("target_mean"),
        *(
            covariance_fn(columns[i], columns[j]).alias(f"_cov_{i}_{j}")
            for i, j in combinations_with_replacement(range(num_features + 1), 2)
        ),
    )

    shrinkage = penalty / col("n")

    def get_matrix_entry(i: int, j: int) -> Column:
        covariance = col(f"_cov_{min(i, j)}_{max(i, j)}")
        return covariance + shrinkage if i == j < num_features else covariance

    augmented_matrix = array(
        *(
            array(*(get_matrix_entry(i, j) for j in range(num_features + 1)))
            for i in range(num_features)
        )
    )
    slopes = col("slopes")
    target_covariances = array(
        *(get_matrix_entry(i, num_features) for i in range(num_features))
    )
    mse = (
        get_matrix_entry(num_features, num_features)
        - dot(slopes, target_covariances)
        - shrinkage * dot(slopes, slopes)
    )
    return moments.withColumn("slopes", _solve(augmented_matrix, num_features)).select(
        *keys,
        "n",
        (col("target_mean") - dot(slopes, col("input_means"))).alias("intercept"),
        sqrt(greatest(mse, lit(0.0))).alias("rmse"),
        "slopes",
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _solve(augmented_matrix: Column, size: int) -> Column:
    """Solve by Gauss-Jordan elimination. The system is positive definite and needs no row swaps."""

    def eliminate_column(matrix: Column, pivot_index: Column) -> Column:
        pivot_row = matrix[pivot_index]

        def reduce_row(row: Column, index: Column) -> Column:
            factor = when(index == pivot_index, 0.0).otherwise(
                row[pivot_index] / pivot_row[pivot_index]
            )
            return zip_with(row, pivot_row, lambda x, y: x - factor * y)

        return transform(matrix, reduce_row)

    reduced_matrix = aggregate(
        lit(list(range(size))), augmented_matrix, eliminate_column
    )
    return transform(reduced_matrix, lambda row, index: row[size] / row[index])
