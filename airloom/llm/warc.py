"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore emits candidate records, each with the offset of its successor. The real records are
those reachable from offset 0. Pointer jumping finds them: first within each split, then across the
splits of a file in a logarithmic number of joins.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    when,
)

from airloom.llm import task_files, warc_records
from airloom.llm.tasks import ColumnBatch, map_batches, repartition_evenly
from airloom.operators.joins import Lookup
from airloom.sources import files
from airloom.sources.scratch import materialize, materialize_with_metrics

SPLIT_BYTES = 4 * 1024 * 1024

_ROWS_PER_BATCH = 256
_CANDIDATE_SCHEMA = (
    "file string, size long, split long, "
    "offsets array<long>, successors array<long>, exits array<long>"
)
_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, page_id long, url string, "
    "refers_to long, stated_digest string, payload_bytes long, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    compressed: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write a record per page (``page_id``, ``url``, ``html``) to a new folder; return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the others get revisit records. Rows tied for that id are all responses,
    and null ids rank last. Null html becomes an empty payload, a null url becomes ``about:blank``,
    and whitespace in a url is percent-encoded. Empty input produces no archive. Other columns are
    ignored. ``_SUCCESS`` marks a complete folder.
    """
    spark = pages.sparkSession
    folder = task_files.create_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url")))
    originals = (
        hashed_pages.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = ~equal_null("original.page_id", "page_id") & isnotnull("original")
    records = Lookup(originals.drop("copies"), ["digest"]).attach(hashed_pages)
    records = records.withColumns(
        {
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            "original": when(is_revisit, col("original")),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rows = _iter_row_dicts(batches)
        if (first_row := next(rows, None)) is None:
            return
        file_name = task_files.part_file_name(".warc.gz" if compressed else ".warc")
        with task_files.publish(folder, file_name) as stream:
            for count, page in enumerate(chain([first_row], rows), 1):
                stream.write(warc_records.format_record(page, date, compressed))
        yield {"records": [count]}

    partition_counts = map_batches(records, write_partition, "records long")
    records_written = (
        materialize_with_metrics(partition_counts, records=F.sum("records"))[1][
            "records"
        ]
        or 0
    )
    files.write_bytes(spark, f"{folder}/_SUCCESS", b"")
    return records_written


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of a ``.warc`` or ``.warc.gz`` file, or of all such files in a folder.

    A row has the record's ``file`` and ``offset``, its ``record_type``, ``record_id``, ``page_id``
    and ``url``, the page that a revisit ``refers_to``, the ``stated_digest`` and ``payload_bytes``
    of the full payload, and the ``payload``, which is null for a revisit. Missing fields are null.
    The read fails if a file's record chain breaks before the end of the file.
    """
    warc_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    splits = warc_files.filter("length > 0").select(
        col("path").alias("file"),
        col("length").alias("size"),
        explode(expr(f"sequence(0, (length - 1) div {split_bytes})")).alias("split"),
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for split in _iter_row_dicts(batches):
            row = split | _find_candidate_records(split, split_bytes)
            yield {name: [value] for name, value in row.items()}

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for split in _iter_row_dicts(batches):
            records = list(_read_reachable_records(split, split_bytes))
            yield {name: [record[name] for record in records] for name in records[0]}

    candidates = map_batches(repartition_evenly(splits), scan_splits, _CANDIDATE_SCHEMA)
    candidates, metrics = materialize_with_metrics(
        candidates, last_split=F.max("split")
    )
    entries = _find_split_entry_offsets(candidates, metrics["last_split"] or 0)
    entries = entries.withColumn("split", expr(f"entry div {split_bytes}"))
    return map_batches(
        repartition_evenly(candidates.join(entries, ["file", "split"])),
        read_splits,
        _RECORD_SCHEMA,
    )


def _find_candidate_records(split: dict, split_bytes: int) -> dict:
    """Return the offset, successor and chain exit offset of each candidate record in a split."""
    start = split["split"] * split_bytes
    compressed = split["file"].endswith(".gz")
    magic = warc_records.GZIP_MAGIC if compressed else warc_records.PLAIN_MAGIC
    links = {}
    with task_files.open_file(split["file"]) as stream:
        stream.seek(start)
        for match in re.finditer(
            re.escape(magic), stream.read(split_bytes + len(magic) - 1)
        ):
            offset = start + match.start()
            if next_offset := warc_records.find_next_record_offset(
                stream, offset, split["size"], compressed
            ):
                links[offset] = next_offset
    offsets = np.fromiter(links, np.int64)
    successors = np.fromiter(links.values(), np.int64)
    tail_indices, _ = _resolve_record_chains(offsets, successors, entry=-1)
    return {
        "offsets": offsets,
        "successors": successors,
        "exits": successors[tail_indices],
    }


def _resolve_record_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's chain tail within a split, and whether ``entry`` reaches the candidate."""
    has_successor = np.isin(successors, offsets)
    pointers = np.where(
        has_successor, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers, reachable


def _find_split_entry_offsets(candidates: DataFrame, last_split: int) -> DataFrame:
    """Return the offsets (``file``, ``entry``) at which the chain from offset 0 enters a split."""
    node_key = ["file", "offset"]
    links = candidates.select(
        "file", "size", inline(arrays_zip("offsets", "exits"))
    ).select(
        "file",
        col("offsets").alias("offset"),
        when(col("exits") < col("size"), col("exits")).alias("exit"),
    )
    starts = candidates.filter("split = 0").select(
        "file", lit(0).cast("long").alias("offset")
    )
    if not last_split:
        return starts.toDF("file", "entry")

    candidate_entries = starts.union(links.select("file", "exit")).distinct()
    nodes = links.join(candidate_entries, node_key, "semi")
    nodes = nodes.withColumns({"target": col("exit"), "reached": col("offset") == 0})
    # After k passes, each target is 2^k hops ahead and the chain's first 2^k splits are reached.
    for _ in range(last_split.bit_length()):
        nodes = materialize(nodes)
        next_hops = nodes.select(*node_key, "target").toDF("file", "target", "further")
        reachable_targets = (
            nodes.filter("reached")
            .select("file", "target", "reached")
            .toDF(*node_key, "marked")
        )
        nodes = nodes.join(reachable_targets, node_key, "left").join(
            next_hops, ["file", "target"], "left"
        )
        reachable = coalesce("marked", "reached").alias("reached")
        nodes = nodes.select(
            *node_key, "exit", col("further").alias("target"), reachable
        )
    exits = nodes.filter("reached AND exit IS NOT NULL").select("file", "exit")
    return starts.union(exits).toDF("file", "entry")


def _read_reachable_records(split: dict, split_bytes: int) -> Iterator[dict]:
    file, entry = split["file"], split["entry"]
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    _, reachable = _resolve_record_chains(offsets, successors, entry)
    end = successors[reachable].max(initial=entry)
    if end < min((split["split"] + 1) * split_bytes, split["size"]):
        raise ValueError(f"{file} has no whole WARC record at offset {end}")
    with task_files.open_file(file) as stream:
        for offset, next_offset in zip(
            offsets[reachable].tolist(), successors[reachable].tolist()
        ):
            record = warc_records.read_record(
                stream, offset, next_offset, file.endswith(".gz")
            )
            yield {"file": file, "offset": offset, **record}


def _iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
