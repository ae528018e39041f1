"""Training sequence packing using bulk-synchronous best-fit bin packing.

Each superstep range-partitions and sorts the pending pieces together with the free slots of open
sequences, largest first. Assignment then reduces to bracket matching: a slot opens a bracket and a
piece closes one, so each piece gets the smallest slot that fits it and is not taken by a
higher-ranked piece. Partitions are scanned independently, starting from the bracket depth carried
over from earlier partitions. Unmatched pieces open as few new sequences as necessary, remaining
capacities are updated, and unassigned pieces are retried in the next superstep.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from airloom.llm.tables import select_keyed_texts
from airloom.llm.tasks import ColumnBatch, map_texts
from airloom.llm.tokenizing import DocumentEncoder
from airloom.sources.scratch import materialize, materialize_with_metrics
from airloom.sources.tables import create_local_table

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_RUN_KEY = ["range", "size", "is_piece"]
_CARRY_SCHEMA = (
    "range long, size long, is_piece boolean, first_place long, depth long, "
    "first_rank long, first_sequence long"
)


def split_into_pieces(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, and every piece after the first is
    full. ``ids`` holds little-endian 32-bit integers. A null or empty text yields only the end
    token. Each row is treated as a separate document, even if its id is null or duplicated. Other
    columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids, token_offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(token_offsets)
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_idx = offsets_to_row_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        start = np.maximum(end - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
        }

    return map_texts(
        select_keyed_texts(documents).drop("text_hash"), split_batch, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Ties in length are broken by a
    hash of id and piece, so the result is independent of partitioning. Duplicate rows are packed
    separately, and empty input produces empty output. Raises ``ValueError`` if a length is null or
    outside [1, ``capacity``].
    """
    is_invalid_size = ~coalesce(col("size").between(1, capacity), lit(False))
    items, metrics = materialize_with_metrics(
        pieces.select(
            monotonically_increasing_id().alias("id"),
            col("length").cast("long").alias("size"),
            xxhash64("doc_id", "piece").alias("tie"),
            struct("*").alias("row"),
        ),
        misfits=count_if(is_invalid_size),
        longest=F.max("size"),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )

    null_id = lit(None).cast("long")
    assignments = [
        items.select("id", "size", "tie", null_id.alias("sequence_id")).limit(0)
    ]
    events = _as_pieces(items)
    num_sequences = 0
    max_slots = 2
    while metrics["longest"]:
        matches, num_opened = _run_superstep(events, num_sequences, capacity)
        unassigned_size = when(isnull("sequence_id"), col("size"))
        matches, metrics = materialize_with_metrics(
            matches, longest=F.max(unassigned_size), shortest=F.min(unassigned_size)
        )
        assigned = matches.filter(isnotnull("sequence_id"))
        assignments.append(assigned.drop("gap"))
        num_sequences = num_sequences + num_opened
        max_slots = min(2 * max_slots, capacity)
        slots = _build_free_slots(
            assigned, metrics["shortest"], metrics["longest"], max_slots
        )
        events = _as_pieces(matches.filter(isnull("sequence_id"))).unionByName(slots)

    offset_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "tie", "id")
    placements = reduce(DataFrame.unionByName, assignments).select(
        "id",
        "sequence_id",
        (F.sum("size").over(offset_window) - col("size")).alias("offset"),
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return items.join(placements, "id").select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _as_pieces(df: DataFrame) -> DataFrame:
    null_gap = lit(None).cast("long").alias("gap")
    return df.select("size", lit(True).alias("is_piece"), "tie", "id", null_gap)


def _build_free_slots(
    assigned: DataFrame, min_size: int, max_size: int, max_slots: int
) -> DataFrame:
    """Split each sequence's remaining capacity into free slots for the next superstep.

    A sequence gets multiple slots if the longest pending piece fits multiple times. A sequence that
    received no piece in the last superstep is closed, since every pending piece is too long for it.
    """
    gaps = assigned.groupBy(col("sequence_id").alias("id")).agg(
        (F.max("gap") - F.sum("size")).alias("gap")
    )
    max_size = lit(max_size).cast("long")
    extra_slots = greatest(
        least(floor(col("gap") / max_size), lit(max_slots)) - 1, lit(0)
    )
    last_slot_size = col("gap") - extra_slots * max_size
    slot_sizes = array_append(
        array_repeat(max_size, extra_slots.cast("int")), last_slot_size
    )
    return gaps.filter(col("gap") >= min_size).select(
        explode(slot_sizes).alias("size"),
        lit(False).alias("is_piece"),
        col("id").alias("tie"),
        "id",
        "gap",
    )


def _run_superstep(
    events: DataFrame, num_sequences: int, capacity: int
) -> tuple[DataFrame, int]:
    """Return pieces with their matched ``sequence_id`` and ``gap``, and the new sequence count."""
    sort_cols = [desc("size"), "is_piece", "tie", "id"]
    ranked = materialize(
        events.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("range", spark_partition_id().cast("long"))
        .withColumn("place", monotonically_increasing_id())
    )
    # A run groups events of the same size and type within a partition, so at most
    # 2 * capacity + (number of partitions) rows are collected to the driver.
    runs = ranked.groupBy(*_RUN_KEY).agg(
        F.min("place").alias("place"), F.count("*").alias("rows")
    )
    carries, num_opened = _compute_carries(
        sorted(runs.collect(), key=lambda run: run.place), capacity
    )
    carries = create_local_table(
        events.sparkSession, carries, StructType.fromDDL(_CARRY_SCHEMA)
    )

    run_offset = col("place") - col("first_place")
    level = col("depth") + when(col("is_piece"), -run_offset).otherwise(run_offset + 1)
    # Slots and pieces alternate within a level, so each level has at most two rows per size.
    matched_slot = lag(struct("id", "gap")).over(
        Window.partitionBy("level").orderBy("place")
    )
    with_levels = ranked.join(broadcast(carries), _RUN_KEY).withColumn("level", level)

    # Unmatched pieces occupy levels 0, -1, -2 and so on, longest first.
    new_sequence_idx = expr(
        f"first_sequence + (-level - first_rank) div ({capacity} div size)"
    )
    matches = with_levels.withColumn("partner", matched_slot).filter("is_piece")
    return (
        matches.select(
            "id",
            "size",
            "tie",
            coalesce(
                "partner.id",
                when(new_sequence_idx < num_opened, new_sequence_idx + num_sequences),
            ).alias("sequence_id"),
            coalesce("partner.gap", lit(capacity)).alias("gap"),
        ),
        num_opened,
    )


def _compute_carries(runs: Sequence[Row], capacity: int) -> tuple[list[tuple], int]:
    """Compute each run's initial scan state and the number of sequences to open.

    Unmatched pieces are grouped into size classes by how many fit in one sequence, and share new
    sequences within their class. No more sequences are opened than any packing would still need.
    """
    depths, depth, min_depth, excess_tokens, min_sequences = [], 0, 0, 0, 0
    unmatched = Counter()
    for run in runs:
        depths.append(depth)
        delta = -run.rows if run.is_piece else run.rows
        depth, excess_tokens = depth + delta, excess_tokens - delta * run.size
        unmatched[capacity // run.size] += max(min_depth - depth, 0)
        min_depth = min(min_depth, depth)
        min_sequences = max(min_sequences, -(-excess_tokens // capacity))

    sequence_counts = [
        -(-count // per_sequence) for per_sequence, count in unmatched.items()
    ]
    offsets = zip(
        accumulate(unmatched.values(), initial=0),
        accumulate(sequence_counts, initial=0),
    )
    class_offsets = dict(zip(unmatched, offsets))
    carries = [
        (
            run.range,
            run.size,
            run.is_piece,
            run.place,
            depth,
            *class_offsets[capacity // run.size],
        )
        for run, depth in zip(runs, depths)
    ]
    return carries, min(max(min_sequences, unmatched[1]), sum(sequence_counts))
