"""Read CSV files of any size with one task per input split, including multiline quoted fields.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. The
first pass therefore computes each split's final quote state for both possible initial states.
Propagating those from the start of the file resolves every split. The second pass merges lines
into records within each partition, and is a plain filter if no field contains a line break. Only
the few records that cross a split boundary are shuffled.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airloom.functions.csv_text import ends_in_quotes
from airloom.sources.scratch import materialize_with_metrics

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A longer record is treated as an unterminated quoted field and fails the read.
MAX_RECORD_BYTES = 1024**3

_MAX_HEADER_LINES = 1000
_BEFORE_ALL_LINES = -1
_AFTER_ALL_LINES = 2**63 - 1

# A split's parse result: its final quote state, and the first and last lines that end a record.
_PARSE_STATE_TYPE = pa.struct(
    {"ends_inside": pa.bool_(), "first_end": pa.int64(), "last_end": pa.int64()}
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "split": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "from_outside": _PARSE_STATE_TYPE,
        "from_inside": _PARSE_STATE_TYPE,
        "has_open_line": pa.bool_(),
        "first_record": pa.string(),
        "first_record_end": pa.int64(),
    }
)


def scan_records(
    spark: SparkSession, paths: Sequence[str], delimiter: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Return the splits (``split``, ``file``, ``header``) and data records (``split``, ``record``).

    Each record is assigned to the ``split`` in which it starts and ends at an unquoted LF or CRLF.
    A byte-order mark and empty lines are skipped.
    """
    lines = _scan_lines(spark, paths)
    quote_flags = {
        "opens": ends_in_quotes("text", False, delimiter),
        "stays": ends_in_quotes("text", True, delimiter),
    }
    splits, metrics = materialize_with_metrics(
        _propagate_quote_state(
            lines.withColumns(quote_flags).mapInArrow(
                _summarise_batches, from_arrow_schema(_SUMMARY_SCHEMA)
            )
        ),
        crossing=F.max(
            when(col("starts_inside"), col("offset") - col("opener.offset"))
        ),
        has_open_line=bool_or("has_open_line"),
        has_open_header=bool_or("has_open_header"),
    )
    if metrics["has_open_header"] or (metrics["crossing"] or 0) > MAX_RECORD_BYTES:
        raise ValueError(f"a quoted field in {', '.join(paths)} does not end")

    # Only a broadcast join preserves line order. It sends one row per split, like Spark's own plan.
    start_split = when(col("starts_inside"), col("opener.split")).alias("continued")
    split_bounds = broadcast(
        splits.select("split", "head_end", "last_end", start_split)
    )
    lines_with_bounds = lines.join(split_bounds, "split", "left")
    raw_records = lines_with_bounds.where(
        "line > head_end AND line <= last_end"
    ).select("split", "text")
    if metrics["has_open_line"]:
        raw_records = raw_records.withColumns(quote_flags).mapInArrow(
            _join_lines, "split long, text string"
        )
    if metrics["crossing"]:
        raw_records = raw_records.unionByName(
            _merge_cross_split_records(lines_with_bounds)
        )

    text = col("text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    records = raw_records.where(~text.isin("", "\r")).select(
        "split", record.alias("record")
    )
    return splits.select("split", "file", "header"), records


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read LF-delimited ``text`` with its ``split``, ``file``, split ``offset`` and ``line`` id.

    Spark sizes splits based on the executors currently available. The scan is planned only once
    here, so that every pass sees the same splits even if executors are added or removed.
    """
    split_key = [
        col(f"_metadata.file_{name}")
        for name in ("path", "block_start", "block_length")
    ]
    lines = spark.read.text(list(paths), lineSep="\n").select(
        xxhash64(*split_key).alias("split"),
        split_key[0].alias("file"),
        split_key[1].alias("offset"),
        monotonically_increasing_id().alias("line"),
        make_valid_utf8("value").alias("text"),
    )
    planned_jdf = spark._jsparkSession.createDataFrame(
        lines._jdf.rdd(), lines._jdf.schema()
    )
    return DataFrame(planned_jdf, spark)


def _propagate_quote_state(summaries: DataFrame) -> DataFrame:
    """Resolve whether each split ``starts_inside`` quotes and where that record began (``opener``).

    A split preserves, toggles or resets the quote state, so the initial state follows from the last
    reset and the number of toggles since. Lines up to ``head_end`` belong to the header or to a
    record from an earlier split. Complete records follow, up to ``last_end``.
    """
    file_window = Window.partitionBy("file").orderBy("offset")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("from_outside.ends_inside")
    stays_quoted = col("from_inside.ends_inside")
    toggles_df = summaries.withColumn(
        "flips", count_if(opens_quote & ~stays_quoted).over(preceding)
    )
    last_reset = last(
        when(opens_quote == stays_quoted, opens_quote.cast("long") + col("flips")), True
    ).over(preceding)
    resolved_df = toggles_df.withColumn(
        "starts_inside", (zeroifnull(last_reset) + col("flips")) % 2 == 1
    )

    starts_inside = col("starts_inside")
    continuation_end = col("from_inside.first_end")
    starts_record = ~starts_inside | continuation_end.isNotNull()
    has_header = (count("first_record").over(preceding) == 0) & isnotnull(
        "first_record"
    )
    head_end = (
        when(starts_inside, coalesce(continuation_end, lit(_AFTER_ALL_LINES)))
        .when(has_header, col("first_record_end"))
        .otherwise(_BEFORE_ALL_LINES)
    )
    parse_state = when(starts_inside, col("from_inside")).otherwise(col("from_outside"))
    return resolved_df.withColumns(
        {
            "opener": F.max(when(starts_record, struct("offset", "split"))).over(
                preceding
            ),
            "head_end": head_end,
            "last_end": parse_state["last_end"],
            "header": first("first_record", True).over(file_window),
            "has_open_header": has_header & isnull("first_record_end"),
        }
    ).drop("from_outside", "from_inside", "first_record", "first_record_end")


def _merge_cross_split_records(lines_with_bounds: DataFrame) -> DataFrame:
    line_id = col("line")
    start_split = when(line_id <= col("head_end"), col("continued"))
    start_split = start_split.when(line_id > col("last_end"), col("split"))
    sorted_lines = sort_array(collect_list(struct("offset", "line", "text")))["text"]
    grouped_lines = lines_with_bounds.where(start_split.isNotNull()).groupBy(
        start_split.alias("split")
    )
    return grouped_lines.agg(array_join(sorted_lines, "\n").alias("text"))


def _ends_inside_quotes(batch: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends in quotes, using the rule in :func:`_propagate_quote_state`."""
    opens_quote, stays_quoted = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    is_reset = opens_quote == stays_quoted
    return (
        np.append(starts_inside, (opens_quote ^ toggle_parity)[is_reset])[
            is_reset.cumsum()
        ]
        ^ toggle_parity
    )


def _summarise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def slice_at_split_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    def get_split_key(batch: pa.RecordBatch) -> dict:
        return batch.select(["split", "file", "offset"])[:1].to_pylist()[0]

    for split_key, split_batches in groupby(slice_at_split_boundaries(), get_split_key):
        yield pa.RecordBatch.from_pylist(
            [split_key | _summarise_split(split_batches)], _SUMMARY_SCHEMA
        )


def _summarise_split(batches: Iterable[pa.RecordBatch]) -> dict:
    """Parse a split from both quote states and capture its first record as a candidate header."""
    from_outside, from_inside = (
        {"ends_inside": starts_inside, "last_end": _BEFORE_ALL_LINES}
        for starts_inside in (False, True)
    )
    has_open_line = False
    header_lines = []
    header_end = None
    for batch in batches:
        line_ids = batch["line"].to_numpy()
        has_open_line = has_open_line or batch["opens"].true_count
        for line_id, text, in_quotes in zip(
            line_ids, batch["text"], _ends_inside_quotes(batch, bool(header_lines))
        ):
            if header_end is not None or len(header_lines) == _MAX_HEADER_LINES:
                break
            if header_lines or text.as_py() not in ("", "\r"):
                header_lines.append(text.as_py())
                header_end = None if in_quotes else line_id
        for parse_state in (from_outside, from_inside):
            quote_states = _ends_inside_quotes(batch, parse_state["ends_inside"])
            parse_state["ends_inside"] = bool(quote_states[-1])
            if len(record_ends := line_ids[~quote_states]):
                parse_state.setdefault("first_end", record_ends[0])
                parse_state["last_end"] = record_ends[-1]
    return {
        "from_outside": from_outside,
        "from_inside": from_inside,
        "has_open_line": bool(has_open_line),
        "first_record": "\n".join(header_lines).removesuffix("\r") or None,
        "first_record_end": header_end,
    }


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into records, buffering an incomplete record across batches."""
    buffer = []
    for batch in batches:
        record_ends = np.flatnonzero(~_ends_inside_quotes(batch, bool(buffer)))
        buffer.append(batch["text"])
        if len(record_ends):
            lines = pa.concat_arrays(buffer)
            offsets = np.append(0, record_ends + 1 + len(lines) - len(batch))
            separator = pa.scalar("\n", lines.type)
            records = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, lines), separator
            )
            yield pa.record_batch(
                {"split": batch["split"].take(record_ends), "text": records}
            )
            buffer = [lines[offsets[-1] :]] if offsets[-1] < len(lines) else []
