"""Read and write a corpus as Simple-8b encoded token files, sorted by ascending ``doc_id``.

A folder holds ``part-*.s8b`` files and, once all of them are complete, the Parquet table ``index``
with a row per segment. A file is a series of segments, each with the token ids of whole documents::

    header    "S8B1", CRC-32 of the body, and the lengths of the body's seven arrays (32 bits each)
    body      words (64 bits), document ids (64), document lengths (32), word offsets (32),
              escape offsets (32), escapes (32), and a null mask for the document ids (8)

All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, greatest, least, lit
from pyspark.sql.types import StructType

from airloom.llm import simple8b, task_files
from airloom.llm.arrays import to_binary_array, lengths_to_offsets
from airloom.llm.tables import DOCUMENT_KEY, select_keyed_texts
from airloom.llm.tasks import (
    ColumnBatch,
    map_batches,
    repartition_evenly,
    slice_text_batches,
)
from airloom.llm.tokenizing import DocumentEncoder
from airloom.sources import files
from airloom.sources.scratch import materialize
from airloom.sources.tables import create_local_table

_MAGIC = b"S8B1"
_BODY_DTYPES = ("<u8", "<i8", "<u4", "<u4", "<u4", "<u4", "?")
_HEADER = struct.Struct(f"<4sI{len(_BODY_DTYPES)}I")
_INDEX_SCHEMA = "file string, offset long, size long, start long, n_tokens long"


def write_token_files(
    documents: DataFrame, folder: str, encoder: DocumentEncoder
) -> None:
    """Encode all documents into ``folder``, which must be new, with one file per range partition.

    A null or empty text encodes to just the end token. Null document ids sort first, ties are
    broken by text hash, and duplicate rows are kept. Empty input produces an empty index. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = task_files.create_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        slices = slice_text_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        file_name = task_files.part_file_name(".s8b")
        segment_sizes = []
        token_counts = []
        with task_files.publish(folder, file_name) as stream:
            for batch in chain([first_slice], slices):
                ids, doc_offsets = encoder.encode(batch["text"])
                segment_sizes.append(
                    stream.write(
                        _serialize_segment(batch["doc_id"], np.diff(doc_offsets), ids)
                    )
                )
                token_counts.append(len(ids))
        yield {
            "file": [file_name] * len(segment_sizes),
            "offset": lengths_to_offsets(segment_sizes)[:-1],
            "size": segment_sizes,
            "start": lengths_to_offsets(token_counts)[:-1],
            "n_tokens": token_counts,
        }

    sorted_docs = (
        select_keyed_texts(documents)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    segments = materialize(map_batches(sorted_docs, write_partition, _INDEX_SCHEMA))

    # Safe to collect: there is at most one file per shuffle partition.
    tokens_per_file = dict(sorted(segments.groupBy("file").sum("n_tokens").collect()))
    file_starts = list(
        zip(tokens_per_file, accumulate(tokens_per_file.values(), initial=0))
    )
    file_starts = create_local_table(
        spark, file_starts, StructType.fromDDL("file string, before long")
    )
    index = segments.join(broadcast(file_starts), "file").withColumn(
        "start", expr("start + before")
    )
    index.drop("before").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. A corrupt segment fails the read.
    """

    def decode_documents(
        segment_start: int, doc_ids: pa.Array, doc_offsets: np.ndarray, packed
    ) -> ColumnBatch:
        return {
            "doc_id": doc_ids,
            "start": segment_start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": to_binary_array(simple8b.decode(packed), doc_offsets),
        }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _map_segments(spark, folder, lit(True), decode_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets ``[start, stop)`` into the columns ``start`` and ``ids``.

    Returns one row per overlapping segment, and decodes only the blocks that overlap the range.
    """

    def decode_overlap(
        segment_start: int, _, doc_offsets: np.ndarray, packed
    ) -> ColumnBatch:
        low = max(start - segment_start, 0)
        high = min(stop - segment_start, int(doc_offsets[-1]))
        first_block, offset = divmod(low, simple8b.IDS_PER_BLOCK)
        ids = simple8b.decode(packed, first_block, -(-high // simple8b.IDS_PER_BLOCK))
        return {
            "start": [segment_start + low],
            "ids": [ids[offset : offset + high - low].tobytes()],
        }

    overlaps_range = greatest("start", lit(start)) < least(
        expr("start + n_tokens"), lit(stop)
    )
    return _map_segments(
        spark, folder, overlaps_range, decode_overlap, "start long, ids binary"
    )


def _map_segments(
    spark: SparkSession, folder: str, predicate, func, schema: str
) -> DataFrame:
    uri = files.get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            data = task_files.read_range(
                f"{uri}/{entry['file']}", entry["offset"], entry["size"]
            )
            yield func(
                entry["start"],
                *_parse_segment(data, f"{entry['file']} at {entry['offset']}"),
            )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    return map_batches(
        repartition_evenly(index.filter(predicate)), read_partition, schema
    )


def _serialize_segment(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    words, escapes, word_offsets, escape_offsets = simple8b.encode(token_ids)
    doc_id_values = doc_ids.fill_null(0)
    null_mask = doc_ids.is_null()
    arrays = (
        words,
        doc_id_values,
        lengths,
        word_offsets,
        escape_offsets,
        escapes,
        null_mask,
    )
    body = b"".join(
        np.array(array).astype(dtype) for array, dtype in zip(arrays, _BODY_DTYPES)
    )
    return _HEADER.pack(_MAGIC, zlib.crc32(body), *map(len, arrays)) + body


def _parse_segment(
    segment: bytes, location: str
) -> tuple[pa.Array, np.ndarray, simple8b.PackedIds]:
    magic, checksum, *counts = _HEADER.unpack_from(segment.ljust(_HEADER.size))
    body = memoryview(segment)[_HEADER.size :]
    arrays = []
    if magic != _MAGIC or checksum != zlib.crc32(body):
        raise ValueError(f"the segment of {location} is damaged")
    for dtype, count in zip(_BODY_DTYPES, counts):
        arrays.append(np.frombuffer(body, dtype, count))
        body = body[arrays[-1].nbytes :]
    words, doc_id_values, lengths, word_offsets, escape_offsets, escapes, null_mask = (
        arrays
    )
    packed = simple8b.PackedIds(words.copy(), escapes, word_offsets, escape_offsets)
    return (
        pa.array(doc_id_values.copy(), mask=null_mask),
        lengths_to_offsets(lengths),
        packed,
    )
