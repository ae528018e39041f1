"""Tests that factorization solves every row exactly without a per-row solver call."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from airloom.models import pollutant_mix
from airloom.operators import factorization
from tests.costs import measure_cost, make_hourly_readings


def best_non_negative(matrix, target):
    candidates = []
    for is_free in map(np.array, product([False, True], repeat=len(target))):
        solution = np.zeros(len(target))
        solution[is_free] = np.linalg.solve(
            matrix[is_free][:, is_free], target[is_free]
        )
        candidates.append(np.maximum(solution, 0))
    return min(candidates, key=lambda x: x @ matrix @ x - 2 * x @ target)


def test_batched_nnls_matches_exhaustive_search(monkeypatch):
    rng = np.random.default_rng(0)
    design_matrices = rng.normal(size=(200, 5, 4))
    targets = rng.normal(size=(200, 5))
    gram_matrices = design_matrices @ design_matrices.transpose(0, 2, 1)
    expected = list(
        map(
            best_non_negative, gram_matrices + factorization._RIDGE * np.eye(5), targets
        )
    )
    monkeypatch.delattr(np.linalg, "solve")
    actual = factorization._solve_nnls(gram_matrices.transpose(1, 2, 0), targets.T)
    assert actual.T == pytest.approx(np.array(expected), abs=1e-7)


def test_fit_iterations_read_blocks_instead_of_rows(spark):
    plans = measure_cost(
        spark, lambda: pollutant_mix.fit_source_profiles(make_hourly_readings(spark))
    ).plans
    iteration_plans = [plan for plan in plans if "slot" in plan]
    assert iteration_plans and all(
        "struct<levels:binary,codes:binary>" in plan for plan in iteration_plans
    )


def test_apportionment_serializes_rows_to_python_only_twice(spark):
    plans = measure_cost(
        spark, lambda: pollutant_mix.apportion_sources(make_hourly_readings(spark))
    ).plans
    python_plans = [plan for plan in plans if "MapIn" in plan or "EvalPython" in plan]
    assert sum("pm25" in plan for plan in python_plans) == 2


def test_iteration_solves_one_equation_per_observed_shared_column(monkeypatch):
    rng = np.random.default_rng(1)
    observations = np.where(
        rng.random((9, 3000)) < 0.4, np.nan, rng.exponential(size=(9, 3000))
    )
    shared_loadings = rng.random((5, 4))
    values, weights = factorization._get_values_and_weights(observations)
    contributions = factorization._solve_contributions(
        values, weights, np.hstack([np.eye(5), shared_loadings])
    )

    system_sizes = []
    original_eliminate = factorization._eliminate

    def eliminate_spy(upper, *args):
        system_sizes.append(len(upper))
        return original_eliminate(upper, *args)

    monkeypatch.setattr(factorization, "_eliminate", eliminate_spy)
    monkeypatch.setattr(factorization, "_BLOCK_ROWS", 100)
    batches = pa.table(list(observations), list("abcdefghi")).to_batches(700)
    partial_sums = []
    for block in factorization._group_by_missing_pattern(batches, 5):
        system_sizes.clear()
        codes = np.arange(block.size).reshape(block.shape)
        partial_sums.append(
            factorization._build_block_equations(block.ravel(), codes, shared_loadings)
        )
        assert block.shape[1] <= 100
        assert set(system_sizes) == set(np.isfinite(block[5:]).sum(axis=0))
    gram, moment, contribution_totals = map(sum, zip(*partial_sums))
    assert gram == pytest.approx(
        np.einsum("in,jn,cn->ijc", contributions, contributions, weights[5:]), rel=1e-9
    )
    assert moment == pytest.approx(contributions @ (weights * values)[5:].T, rel=1e-9)
    assert contribution_totals == pytest.approx(contributions.sum(axis=1), rel=1e-9)
