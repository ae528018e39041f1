"""Tests that each query with a SQL definition returns the same rows as that SQL."""

from itertools import product

import pytest

from airloom.cli import QUERIES
from airloom.definitions import load_sql, list_sql_names
from tests.support import assert_same_rows, run_sql

DEFINED_QUERIES = {name: name for name in list_sql_names() if name in QUERIES}
CASES = list(product(DEFINED_QUERIES, ["awkward", "empty", "small"]))


@pytest.fixture(scope="module")
def results(spark, run_ahead, awkward_dir, empty_dir, small_dir):
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir, "small": small_dir}

    def compute_actual_and_expected(case):
        name, dataset = case
        actual = QUERIES[name](spark, data_dirs[dataset]).toArrow()
        return actual, run_sql(load_sql(DEFINED_QUERIES[name]), data_dirs[dataset])

    return run_ahead(test_query_equals_its_definition, compute_actual_and_expected)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_equals_its_definition(results, case):
    assert_same_rows(*results[case].result())


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - DEFINED_QUERIES.keys()))
def test_query_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).isEmpty()
