"""Principal component analysis and source apportionment of pollutant concentrations."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, greatest, lit, when

from airloom import schema
from airloom.functions.numeric import finite, is_finite
from airloom.operators.factorization import fit_profiles, estimate_factor_contributions
from airloom.sources.tables import create_local_table

NUM_COMPONENTS = 3
LOADINGS_SCHEMA = schema.table(
    component=schema.INT,
    pollutant=schema.TEXT,
    n=schema.LONG,
    loading=schema.DOUBLE,
    variance_share=schema.DOUBLE,
)

# NOx and THC are sums of other pollutants, so they are excluded to avoid double counting.
SPECIES = tuple(name for name in schema.POLLUTANTS if name not in ("nox", "thc"))
# Each tracer is attributed to a single source. The shares of the other pollutants are fitted.
TRACERS = {
    "traffic": "no",
    "industry": "so2",
    "dust": "spm",
    "photochemical": "ox",
    "background": "ch4",
}
SOURCE_PROFILES_SCHEMA = schema.table(
    source=schema.TEXT,
    pollutant=schema.TEXT,
    network_mean=schema.DOUBLE,
    share=schema.DOUBLE,
)


def fit_pollutant_pca(
    readings: DataFrame, num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Return the leading principal components of the pollutant correlation matrix.

    Only complete readings are used. Spark aggregates the 11 by 11 matrix in two passes, and only
    that matrix is decomposed on the driver. The result is empty if there are too few readings or
    a pollutant is constant.
    """
    names = list(schema.POLLUTANTS)
    complete = readings.select(*(finite(name).alias(name) for name in names)).dropna()
    n, means, ranges = complete.agg(
        count("*"),
        array(*(avg(name) for name in names)),
        array(*(F.max(name) - F.min(name) for name in names)),
    ).first()
    if n <= len(names) or not all(ranges):
        return create_local_table(readings.sparkSession, [], LOADINGS_SCHEMA)

    centred = complete.withColumns(
        {name: col(name) - mean for name, mean in zip(names, means)}
    )
    pairs = combinations_with_replacement([col(name) for name in names], 2)
    scatter = np.zeros((len(names), len(names)))
    scatter[np.triu_indices(len(names))] = centred.agg(
        *(F.sum(a * b) for a, b in pairs)
    ).first()
    norms = np.sqrt(np.diag(scatter))
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter / np.outer(norms, norms), UPLO="U"
    )

    rows = []
    for component in range(1, num_components + 1):
        vector, share = eigenvectors[:, -component], eigenvalues[-component] / len(
            names
        )
        _, _, dominant_loading = min(zip(-np.abs(vector).round(12), names, vector))
        loadings = (vector * np.sign(dominant_loading)).tolist()
        rows += [
            (component, name, n, loading, float(share))
            for name, loading in zip(names, loadings)
        ]
    return create_local_table(readings.sparkSession, rows, LOADINGS_SCHEMA)


def fit_source_profiles(readings: DataFrame) -> DataFrame:
    """Fit each source's emission profile by non-negative matrix factorisation of all readings.

    Pollutants are scaled by their ``network_mean``, and each source's shares sum to 1. Sources
    that are not detected in the readings are omitted.
    """
    means = readings.agg(*(avg(_clean_concentration(name)) for name in SPECIES)).first()
    scales = {name: mean or 1.0 for name, mean in zip(SPECIES, means)}
    profiles = fit_profiles(
        readings.select(*_scale_concentrations(scales)), [*TRACERS.values()]
    )
    rows = [
        (source, name, scales[name], share)
        for source, profile in zip(TRACERS, profiles.tolist())
        if any(profile)
        for name, share in zip(SPECIES, profile)
    ]
    return create_local_table(readings.sparkSession, rows, SOURCE_PROFILES_SCHEMA)


def apportion_sources(
    readings: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Decompose each reading into non-negative source contributions.

    A contribution of 1 equals the total of a reading with every pollutant at its network mean.
    ``unexplained`` is the residual as a fraction of the reading. Missing pollutants are excluded
    from the fit, and a reading with none gets nulls. ``profiles`` optionally supplies precomputed
    output of :func:`fit_source_profiles`.
    """
    profiles = fit_source_profiles(readings) if profiles is None else profiles
    scales = dict.fromkeys(SPECIES, 1.0)
    shares = np.zeros((len(TRACERS), len(SPECIES)))
    for row in profiles.collect():
        scales[row.pollutant] = row.network_mean
        shares[list(TRACERS).index(row.source), SPECIES.index(row.pollutant)] = (
            row.share
        )

    scaled_cols = _scale_concentrations(scales)
    contributions = estimate_factor_contributions(
        scaled_cols, shares * len(SPECIES), list(TRACERS)
    )
    has_values = coalesce(*(finite(name) for name in SPECIES)).isNotNull()
    max_contribution = greatest(*TRACERS)
    main_source = coalesce(
        *(when(col(source) == max_contribution, source) for source in TRACERS)
    )
    return (
        readings.select(
            *schema.READING_KEY, when(has_values, contributions).alias("mix")
        )
        .select(*schema.READING_KEY, "mix.*")
        .withColumn("main_source", when(max_contribution > 0, main_source))
    )


def _clean_concentration(name: str) -> Column:
    """Replace non-finite values with null and clip negative values (sensor drift) to zero."""
    return when(is_finite(name), greatest(name, lit(0.0)))


def _scale_concentrations(scales: dict[str, float]) -> list[Column]:
    return [(_clean_concentration(name) / scales[name]).alias(name) for name in SPECIES]
