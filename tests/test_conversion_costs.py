"""Tests that conversion code can be JIT-compiled and the numeric fast path preserves values."""

import re
from itertools import product

from pyspark.sql.functions import array

from airloom import schema
from airloom.functions.text import parse_number, parse_numbers
from airloom.plans.conversion import validate_records
from airloom.sources.csv import scan_observation_cells, write_csv
from tests.costs import make_hourly_readings
from tests.support import make_df

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def test_conversion_codegen_stays_within_jit_limit(spark, configure, tmp_path, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    write_csv(make_hourly_readings(spark, hours=1), f"{tmp_path}/raw")
    validate_records(scan_observation_cells(spark, f"{tmp_path}/raw")).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_parse_numbers_matches_per_column_parsing(spark):
    # Synthetic valid and malformed cell values.
    texts = [
        "".join(chars) for size in range(6) for chars in product("07.-", repeat=size)
    ]
    texts += [
        None,
        " 1 ",
        "+1",
        "1e3",
        "NaN",
        "nan",
        "Infinity",
        "0.012F",
        "1\n",
        "9" * 400,
    ]
    rows = (
        {"a": text, "b": other} for text in texts for other in ("1.5", "", None, "x")
    )
    raw_df = make_df(spark, schema.table(a=schema.TEXT, b=schema.TEXT), rows)
    parsed_df = raw_df.select(
        parse_numbers(["a", "b"]), array(parse_number("a"), parse_number("b"))
    )
    assert all(
        repr(actual) == repr(expected) for actual, expected in parsed_df.collect()
    )
