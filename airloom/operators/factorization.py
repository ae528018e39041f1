"""Non-negative matrix factorisation of a tall-and-skinny table with missing values.

Each row is modelled as a non-negative combination of factor profiles. Contributions and profiles
are fitted by alternating weighted least squares (Paatero and Tapper, "Positive matrix
factorization", 1994). A row's contributions depend only on that row, and the profiles only on a
few sums over all rows. Each pass is therefore a single scan that shuffles only those sums, and the
contributions are never stored. The rows are materialised once in blocks, which avoids row-by-row
conversion on each pass and allows a vectorised solve per block.

The unconstrained factorisation is not unique, so a fit would drift between equivalent solutions
without converging. Each factor therefore has an exclusive tracer column that fixes its scale. Only
the remaining shared columns are fitted, and solving a row takes one equation per non-missing
shared column.
"""

import logging
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from airloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Assumed measurement error for columns with a mean of about 1: a floor plus a relative term.
_ERROR_FLOOR = 0.2
_ERROR_SHARE = 0.1
# Keeps a factor's contribution at zero when no value in the row constrains it.
_RIDGE = 1e-2
_MAX_BLOCK_PIVOTS = 3
_EPSILON = 1e-9
_MAX_CONVERGENCE_RATE = 0.99
# Blocks are large enough to amortise NumPy call overhead. A reader buffers one row group of blocks.
_BLOCK_ROWS = 12_000
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_WORKING_BYTES = 24 * 1024 * 1024


def fit_profiles(
    rows: DataFrame,
    tracers: Sequence[str],
    tolerance: float = 0.003,
    max_passes: int = 300,
) -> np.ndarray:
    """Fit the profiles (factors by columns). Each sums to 1, or is all zero for an absent factor.

    ``rows`` must contain only the non-negative columns, with nulls for missing values. Every pass
    scans all rows. The fit stops when the total remaining change in every share, extrapolated from
    the convergence rate, is within ``tolerance``. Raises ``RuntimeError`` if it has not converged
    after ``max_passes``.
    """
    tracer_mask = np.array(
        [[float(name == tracer) for name in rows.columns] for tracer in tracers]
    )
    profiles = tracer_mask.copy()
    shares = tracer_mask
    previous_change = 0.0
    is_shared = ~tracer_mask.any(axis=0)
    tracer_indices = [rows.columns.index(tracer) for tracer in tracers]
    blocks = _materialize_blocks(
        rows, tracer_indices, np.flatnonzero(is_shared).tolist()
    )
    for iteration in range(1, max_passes + 1):
        gram, rhs, factor_totals = _sum_normal_equations(blocks, profiles[:, is_shared])
        profiles[:, is_shared] = _solve_nnls(gram, rhs)
        previous_shares = shares
        shares = profiles / profiles.sum(axis=1, keepdims=True)
        change = np.abs(shares - previous_shares).max()
        log.info("factorisation pass %d: change %.2g", iteration, change)
        rate = (
            min(change / previous_change, _MAX_CONVERGENCE_RATE)
            if iteration > 2
            else _MAX_CONVERGENCE_RATE
        )
        if change / (1 - rate) <= tolerance:
            return shares * (factor_totals[:, None] > 0)
        previous_change = change
    raise RuntimeError(f"the profiles did not settle in {max_passes} passes")


def estimate_factor_contributions(
    columns: Sequence[Column], profiles: np.ndarray, factors: Sequence[str]
) -> Column:
    """Return a struct of each factor's contribution to a row and the ``unexplained`` fraction."""
    field_names = [*factors, "unexplained"]

    @pandas_udf(", ".join(f"{name} double" for name in field_names))
    def fit_contributions(*batch: pd.Series) -> pd.DataFrame:
        values, weights = _get_values_and_weights(
            np.array([col.to_numpy(float) for col in batch])
        )
        contributions = _solve_contributions(values, weights, profiles)
        abs_error = np.abs(values - profiles.T @ contributions).sum(
            axis=0, where=weights > 0
        )
        unexplained = abs_error / np.maximum(values.sum(axis=0), np.finfo(float).tiny)
        return pd.DataFrame(dict(zip(field_names, [*contributions, unexplained])))

    return fit_contributions(*columns)


def _materialize_blocks(
    rows: DataFrame, tracer_indices: list[int], shared_indices: list[int]
) -> DataFrame:
    """Materialise dictionary-encoded blocks, one per row, as ``levels`` and ``codes``.

    ``levels`` holds the block's distinct values and ``codes`` each cell's index into them. Tracer
    columns come first. All rows in a block are missing the same shared columns.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reordered = (batch.select(tracer_indices + shared_indices) for batch in batches)
        for block in _group_by_missing_pattern(reordered, len(tracer_indices)):
            encoded = pa.array(block.ravel()).dictionary_encode()
            levels = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(levels)))
            yield pa.record_batch(
                {"levels": [levels.tobytes()], "codes": [codes.tobytes()]}
            )

    spark = rows.sparkSession
    blocks = rows.mapInArrow(encode_blocks, "levels binary, codes binary")
    path = new_scratch_path(spark, "blocks")
    blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(blocks.schema).parquet(path)


def _group_by_missing_pattern(
    batches: Iterator[pa.RecordBatch], num_factors: int
) -> Iterator[np.ndarray]:
    """Yield all rows in blocks (columns by rows), grouped by which shared columns are missing."""
    buffers = defaultdict(list)
    for batch in batches:
        values = np.array(
            [col.to_numpy(zero_copy_only=False) for col in batch.columns], float
        )
        is_missing = np.isnan(values[num_factors:])
        order = np.lexsort(is_missing) if len(is_missing) else np.arange(len(batch))
        boundaries = (
            np.flatnonzero(np.diff(is_missing.take(order, axis=1)).any(axis=0)) + 1
        )
        for row_indices in filter(len, np.split(order, boundaries)):
            chunks = buffers[is_missing[:, row_indices[0]].tobytes()]
            chunks.append(values.take(row_indices, axis=1))
            if (count := sum(chunk.shape[1] for chunk in chunks)) > _BLOCK_ROWS:
                *full_blocks, remainder = np.hsplit(
                    np.hstack(chunks), range(_BLOCK_ROWS, count, _BLOCK_ROWS)
                )
                chunks[:] = [remainder]
                yield from full_blocks
    yield from map(np.hstack, buffers.values())


def _sum_normal_equations(
    blocks: DataFrame, shared_profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve every row, then sum normal equations per shared column and contributions per factor."""
    num_factors, num_cols = shared_profiles.shape
    sizes = [num_factors * num_factors * num_cols, num_factors * num_cols, num_factors]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # After freeing an array this large, the C allocator reuses working memory between blocks
        # instead of requesting it from the OS again page by page.
        np.empty(_WORKING_BYTES, np.uint8)
        sums = np.zeros(sum(sizes))
        for batch in batches:
            for packed_levels, packed_codes in zip(batch["levels"], batch["codes"]):
                levels = np.frombuffer(packed_levels.as_py())
                codes = np.frombuffer(
                    packed_codes.as_buffer(), np.min_scalar_type(len(levels))
                )
                block_sums = _build_block_equations(
                    levels, codes.reshape(num_factors + num_cols, -1), shared_profiles
                )
                sums += np.concatenate(block_sums, axis=None)
        yield pa.record_batch({"slot": np.arange(len(sums)), "total": sums})

    totals = (
        blocks.mapInArrow(compute_partial_sums, "slot long, total double")
        .groupBy("slot")
        .sum("total")
    )
    sums = np.zeros(sum(sizes))
    for slot, total in totals.collect():
        sums[slot] = total
    gram, rhs, factor_totals = np.split(sums, np.cumsum(sizes[:-1]))
    return (
        gram.reshape(num_factors, num_factors, num_cols),
        rhs.reshape(num_factors, num_cols),
        factor_totals,
    )


def _build_block_equations(
    levels: np.ndarray, codes: np.ndarray, shared_profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute one block's terms for :func:`_sum_normal_equations`, skipping missing columns."""
    num_factors, num_cols = shared_profiles.shape
    values, weights = _get_values_and_weights(levels)
    variances = 1 / (weights + _RIDGE)
    present_cols = np.flatnonzero(~np.isnan(levels[codes[num_factors:, 0]]))
    tracer_codes = codes[:num_factors].astype(np.intp)
    shared_codes = codes[num_factors + present_cols].astype(np.intp)
    targets = values.take(shared_codes, mode="clip")
    target_weights = weights.take(shared_codes, mode="clip")
    prior_means = (weights * values * variances).take(tracer_codes, mode="clip")
    contributions = _solve_contributions_with_tracers(
        shared_profiles[:, present_cols],
        prior_means,
        variances.take(tracer_codes, mode="clip"),
        targets,
        1 / target_weights,
    )
    gram = np.zeros((num_factors, num_factors, num_cols))
    rhs = np.zeros((num_factors, num_cols))
    for column, target, weight in zip(present_cols, targets, target_weights):
        weighted = contributions * weight
        gram[:, :, column], rhs[:, column] = (
            weighted @ contributions.T,
            weighted @ target,
        )
    return gram, rhs, contributions.sum(axis=1)


def _solve_contributions_with_tracers(
    shared_profiles: np.ndarray,
    prior_means: np.ndarray,
    prior_vars: np.ndarray,
    targets: np.ndarray,
    target_vars: np.ndarray,
) -> np.ndarray:
    """Compute :func:`_solve_contributions` exactly, given tracers: one equation per shared column.

    ``prior_means`` are the contributions estimated from the tracers alone. Their residuals against
    the shared ``targets`` update each one in proportion to its variance in ``prior_vars`` (the
    Woodbury identity). A factor that would become negative is fixed at zero, using the same
    pivoting as :func:`_solve_nnls`.
    """
    products = [
        (shared_profiles[:, row:] * shared_profiles[:, [row]]).T
        for row in range(len(targets))
    ]

    def compute_posterior(free_means: np.ndarray, free_vars: np.ndarray) -> np.ndarray:
        upper = [product @ free_vars for product in products]
        posterior = shared_profiles @ _eliminate(
            upper, target_vars, targets - shared_profiles.T @ free_means
        )
        posterior *= prior_vars
        posterior += prior_means
        return posterior

    solution = compute_posterior(prior_means, prior_vars)
    unsolved, is_free = np.arange(prior_means.shape[1]), np.ones(
        prior_means.shape, bool
    )
    is_infeasible = solution < -_EPSILON
    for pivot in range(_MAX_BLOCK_PIVOTS + 2 ** len(prior_means)):
        remaining = np.flatnonzero(is_infeasible.any(axis=0))
        if not remaining.size:
            break
        if pivot >= _MAX_BLOCK_PIVOTS:
            is_infeasible &= is_infeasible.cumsum(axis=0) == 1
        unsolved, is_free, prior_means, prior_vars, targets, target_vars = (
            array.take(remaining, axis=-1, mode="clip")
            for array in (
                unsolved,
                is_free ^ is_infeasible,
                prior_means,
                prior_vars,
                targets,
                target_vars,
            )
        )
        values = compute_posterior(prior_means * is_free, prior_vars * is_free)
        solution[:, unsolved] = values
        is_infeasible = (is_free & (values < -_EPSILON)) | (
            ~is_free & (values > _EPSILON)
        )
    return np.maximum(solution, 0, out=solution)


def _get_values_and_weights(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-filled values and inverse-variance weights (0 if missing, small for spikes)."""
    values = np.nan_to_num(raw)
    return values, ~np.isnan(raw) / (_ERROR_FLOOR + _ERROR_SHARE * values) ** 2


def _solve_contributions(
    values: np.ndarray, weights: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    num_factors = len(profiles)
    gram = (profiles[:, None] * profiles[None]).reshape(num_factors**2, -1) @ weights
    rhs = profiles @ (weights * values)
    return _solve_nnls(gram.reshape(num_factors, num_factors, -1), rhs)


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve small non-negative least squares problems exactly, batched along the last axis.

    Uses block principal pivoting: at first, all infeasible variables switch between free and fixed
    together. After ``_MAX_BLOCK_PIVOTS`` iterations only the first one switches, which prevents
    cycling (Murty, 1974).
    """
    unsolved, is_free = np.arange(rhs.shape[1]), rhs > 0
    solution = values = _solve_free_variables(gram, rhs, is_free)
    for pivot in range(_MAX_BLOCK_PIVOTS + 2 ** len(rhs)):
        gradient = np.einsum("ijn,jn->in", gram, values) - rhs
        is_infeasible = (values < -_EPSILON) | (~is_free & (gradient < -_EPSILON))
        remaining = np.flatnonzero(is_infeasible.any(axis=0))
        if not remaining.size:
            break
        if pivot >= _MAX_BLOCK_PIVOTS:
            is_infeasible &= is_infeasible.cumsum(axis=0) == 1
        unsolved, is_free, gram, rhs = (
            array.take(remaining, axis=-1)
            for array in (unsolved, is_free ^ is_infeasible, gram, rhs)
        )
        solution[:, unsolved] = values = _solve_free_variables(gram, rhs, is_free)
    return np.maximum(solution, 0) + 0.0


def _solve_free_variables(
    gram: np.ndarray, rhs: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    """Solve for the free variables, fixing the others at zero with an infinite ridge penalty."""
    upper = [gram[row, row:].copy() for row in range(len(rhs))]
    return _eliminate(upper, np.where(is_free, _RIDGE, np.inf), rhs.copy())


def _eliminate(
    upper: list[np.ndarray], ridges: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Solve a batch of symmetric systems in place by vectorised Gaussian elimination.

    ``upper`` holds the rows of the upper triangles. Adding ``ridges`` to the diagonals makes the
    systems positive definite, so no row pivoting is needed.
    """
    size, multipliers = len(values), []
    for row in range(size):
        inverse_pivot = 1 / (upper[row][0] + ridges[row])
        multipliers.append(upper[row][1:] * inverse_pivot)
        for offset, multiplier in enumerate(multipliers[row], 1):
            upper[row + offset] -= multiplier * upper[row][offset:]
        values[row + 1 :] -= multipliers[row] * values[row]
        values[row] *= inverse_pivot
    for row in reversed(range(size - 1)):
        values[row] -= np.einsum("in,in->n", multipliers[row], values[row + 1 :])
    return values
