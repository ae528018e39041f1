"""Tests that observation CSV parsing matches Python's csv reader regardless of split boundaries."""

import csv
import gzip
import io
import json
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import isnull, spark_partition_id

from airloom import schema
from airloom.sources import large_csv
from airloom.sources.csv import MALFORMED_COLUMN, scan_observation_cells
from airloom.streaming.launch import run_stream

COLUMN_NAMES = schema.OBSERVATIONS.names

# Raw CSV remark fields, designed to cause parsing errors in a reader that starts mid-file.
REMARKS = [
    "plain",
    '5" inlet',
    'a""b"',
    "back\\",
    '""',
    '"a, ""b"" \\"',
    '"cr\rlf\ncrlf\r\nend"',
    '"\n\n"',
    '"ends in a comma,"',
    '"\n"",""\n"',
    '"' + ("pasted,9,2024-03-10 01:00" + ",1" * 16 + "\n") * 60 + '"',
]


def make_csv_text(remarks, num_records=150, delimiter=",", seed=0):
    rng = Random(seed)
    lines = [
        ",".join(
            [
                '"Remark"',
                *(
                    rng.choice([name, name.upper(), name.title()])
                    for name in COLUMN_NAMES
                ),
            ]
        )
    ]
    for index in range(num_records):
        stationid = rng.choice([f"{index:03}", f'"{index}\r\n"'])
        measures = [rng.choice(["1", '"2"', ""])] * rng.choice([16] * 9 + [15, 17])
        lines.append(
            ",".join([rng.choice(remarks), stationid, "2024-03-10 02:00", *measures])
        )
    text = "".join(rng.choice(["\n", "\r\n", "\n\r\n"]) + line for line in lines)
    return text.replace(",", delimiter)


def parse_expected_cells(text, delimiter=","):
    """Return a Counter of valid records (without the remark column) and the malformed record count."""
    header, *rows = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    )
    valid_counts = Counter(tuple(row[1:]) for row in rows if len(row) == len(header))
    return valid_counts, len(rows) - valid_counts.total()


def test_scan_handles_quote_and_line_ending_combinations(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "23",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure({"spark.sql.files.maxPartitionNum": "4"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [
        "".join(tokens) for tokens in product(['""', ",", "\n", "\r", "a"], repeat=4)
    ]
    records = [f'{index}"x,"{text}"' for index, text in enumerate(texts)]
    (tmp_path / "raw.csv").write_bytes(
        ("\n" * 60 + "\r\n".join(["a,b", *records])).encode()
    )
    splits_df, records_df = large_csv.scan_records(spark, [f"{tmp_path}/raw.csv"])
    # Replanning would now produce different split boundaries, as can happen after executor loss.
    configure({"spark.sql.files.maxPartitionBytes": "101"})
    assert sorted(row.record for row in records_df.collect()) == sorted(records)
    assert records_df.join(splits_df, "split").select(
        "header"
    ).distinct().collect() == [("a,b",)]


def test_unmatched_quote_does_not_prevent_parallel_read(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    text = make_csv_text(["plain"]).replace("plain", '5" inlet', 1)
    (tmp_path / "raw.csv").write_bytes(text.encode())
    cells_df = scan_observation_cells(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in cells_df.collect())
    assert rows_per_task.total() == 150 and max(rows_per_task.values()) < 50


@pytest.mark.parametrize(
    "remark, joins_lines", [('"a,""b"""', False), ('"a\n\n\n\nb"', True)]
)
def test_lines_are_joined_only_for_multiline_fields(
    spark, configure, tmp_path, remark, joins_lines
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    header, *records = (f'{index}",{remark}' for index in range(60))
    (tmp_path / "raw.csv").write_bytes("\r\n\n".join(["", header, *records]).encode())
    splits_df, records_df = large_csv.scan_records(spark, [f"{tmp_path}/raw.csv"])
    assert sorted(row.record for row in records_df.collect()) == sorted(records)
    assert {row.header for row in splits_df.collect()} == {header}
    assert ("MapInArrow" in records_df._jdf.queryExecution().toString()) == joins_lines


def test_headers_are_parsed_per_file(spark, tmp_path):
    text = make_csv_text(REMARKS, 20)
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "b.csv").write_text(2 * (",".join(reversed(COLUMN_NAMES)) + "\n"))
    (tmp_path / "c.csv").write_text("")
    valid_df = scan_observation_cells(spark, str(tmp_path)).filter(
        isnull(MALFORMED_COLUMN)
    )
    actual = Counter(map(tuple, valid_df.select(COLUMN_NAMES).collect()))
    assert actual == parse_expected_cells(text)[0] + Counter([tuple(COLUMN_NAMES)])


def test_stream_ingests_plain_csv_in_multiple_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    lines = [
        ";".join(COLUMN_NAMES).upper(),
        *(f"{n:03};2024-03-10 02:00{';1' * 16}" for n in range(200)),
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "march [1].csv").write_text("\n".join(lines))
    (tmp_path / "inbox" / "empty.csv").touch()
    stream_dirs = f"{tmp_path}/inbox", f"{tmp_path}/job"
    result_df = run_stream(spark, "convert", *stream_dirs, max_files=1, delimiter=";")
    assert sorted(row.stationid for row in result_df.collect()) == [
        f"{n:03}" for n in range(200)
    ]
    assert len(result_df.inputFiles()) > 2
