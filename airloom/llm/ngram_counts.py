"""Unpruned corpus-wide counts for the n-grams in each block of documents.

Documents are written once as blocks of token ids. Each block sends its distinct n-grams and their
local training counts to shards, which aggregate the counts and respond with corpus totals. N-grams
are sharded by a hash of the whole n-gram, so frequent words cause no skew and the full model is
never held in one place. The same 63-bit hash serves as the n-gram's key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from airloom.llm import task_files
from airloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    decode_varints,
    encode_varints,
)
from airloom.llm.tasks import (
    ColumnBatch,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    repartition_evenly,
    slice_text_batches,
)
from airloom.llm.words import Words
from airloom.sources.scratch import materialize_with_metrics, new_scratch_path

# End-of-document token. It also serves as the context for each document's first word.
END_TOKEN = 0

BLOCK_BYTES = 8 * 1024 * 1024

_NGRAMS_PER_SHARD = 2_000_000

# With at least this many shards, the low seven bytes identify a hash within its shard, so only
# those bytes are shuffled.
_MIN_SHARDS = 256
_SHUFFLED_HASH_BYTES = 7

_BLOCK_INDEX_SCHEMA = (
    "file string, offset long, size long, n_tokens long, train_tokens long"
)
_STORED_BLOCK_SCHEMA = pa.schema(
    {
        "doc_id": pa.list_(pa.int64()),
        "held_out": pa.list_(pa.bool_()),
        "word_keys": pa.large_binary(),
        "tokens": pa.large_binary(),
    }
)


@dataclass
class Ngrams:
    """The distinct n-grams of one order in a block.

    ``context`` and ``suffix`` index the lower-order n-grams formed by dropping the last and first
    word, respectively. ``in_block`` and ``in_corpus`` count occurrences in training documents.
    """

    keys: np.ndarray
    word: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    in_block: np.ndarray
    in_corpus: np.ndarray | None = None


class Block:
    """A batch of whole documents, with their concatenated ``tokens`` and ``ngrams`` by order."""

    def __init__(self, entry: dict, order: int):
        data = task_files.read_range(entry["file"], entry["offset"], entry["size"])
        batch = pa.ipc.read_record_batch(pa.py_buffer(data), _STORED_BLOCK_SCHEMA)
        self.doc_id = batch["doc_id"][0].values
        self.held_out = batch["held_out"][0].values
        self.tokens = decode_varints(byte_view(batch["tokens"])[0])
        self.bounds = np.append(0, np.flatnonzero(self.tokens == END_TOKEN) + 1)
        self.ngrams = self._find_ngrams(
            byte_view(batch["word_keys"])[0].view(np.uint64), order
        )
        if "counts" in entry:
            totals = decode_varints(np.frombuffer(entry["counts"], np.uint8))
            totals[np.argsort(self.keys())] = totals.copy()
            level_offsets = lengths_to_offsets(
                [len(level.keys) for level in self.ngrams]
            )[1:-1]
            for level, counts in zip(self.ngrams, np.split(totals, level_offsets)):
                level.in_corpus = counts

    def keys(self) -> np.ndarray:
        """Return all n-gram hashes, lowest order first. Only unigram hashes have the low bit set."""
        return np.concatenate([level.keys for level in self.ngrams])

    def _find_ngrams(self, word_keys: np.ndarray, order: int) -> list[Ngrams]:
        tokens, vocab_size = self.tokens, len(word_keys)
        train_mask = ~np.repeat(self.held_out.to_numpy(False), np.diff(self.bounds))
        empty_context = np.zeros(vocab_size, np.int64)
        counts = np.bincount(tokens[train_mask], minlength=vocab_size)
        levels = [
            Ngrams(
                word_keys, np.arange(vocab_size), empty_context, empty_context, counts
            )
        ]
        # Ids of the latest level's n-grams ending at and just before each token, or -1 if none.
        suffix_ids = tokens
        context_ids = np.append(END_TOKEN, tokens[:-1])
        while len(levels) < order:
            positions = np.flatnonzero(context_ids >= 0)
            ngram_ids, pairs = pd.factorize(
                context_ids[positions] * vocab_size + tokens[positions]
            )
            context, word = np.divmod(pairs, vocab_size)
            suffix = np.empty(len(pairs), np.int64)
            suffix[ngram_ids] = suffix_ids[positions]
            context_keys = pd.util.hash_array(levels[-1].keys)[context]
            keys = pd.util.hash_array(context_keys + word_keys[word])
            counts = np.bincount(ngram_ids[train_mask[positions]], minlength=len(pairs))
            levels.append(Ngrams(keys >> 1 << 1, word, context, suffix, counts))
            suffix_ids = np.full(len(tokens), -1)
            suffix_ids[positions] = ngram_ids
            context_ids = np.append(
                -1, np.where(tokens == END_TOKEN, -1, suffix_ids)[:-1]
            )
        return levels


@dataclass(frozen=True)
class CountedCorpus:
    """Stored blocks with their corpus counts, plus total and distinct training token counts."""

    blocks: DataFrame
    order: int
    train_tokens: int
    vocabulary: int

    def map_blocks(self, func, schema: str) -> DataFrame:
        """Apply ``func`` to each :class:`Block` and return its output columns as a DataFrame."""
        return _map_blocks(
            self.blocks, self.order, lambda _, block: func(block), schema
        )


def count_ngrams(
    texts: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Count n-grams up to length ``order`` in rows of ``doc_id``, ``text`` and ``held_out``."""
    spark = texts.sparkSession
    folder = task_files.create_folder(spark, new_scratch_path(spark, "word-blocks"))
    block_index = map_batches(
        texts,
        lambda batches: _write_blocks(batches, folder, block_bytes),
        _BLOCK_INDEX_SCHEMA,
    )
    blocks, totals = materialize_with_metrics(
        block_index.withColumn("block", monotonically_increasing_id()),
        n_tokens=F.sum("n_tokens"),
        train_tokens=F.sum("train_tokens"),
    )
    # Shards are hash-partitioned, so each task needs several for the load to be balanced.
    target_shards = order * (totals["n_tokens"] or 0) // _NGRAMS_PER_SHARD
    num_shards = max(target_shards, 4 * get_shuffle_partitions(spark), _MIN_SHARDS)

    requests = _map_blocks(
        blocks,
        order,
        lambda entry, block: _build_count_requests(entry["block"], block, num_shards),
        "shard int, block long, keys binary, counts binary",
    )
    response_schema = "block long, shard int, counts binary, vocabulary long"
    responses = map_groups(requests, "shard", _aggregate_shard_counts, response_schema)
    # A block's merged responses scale with the block size, regardless of the number of shards.
    merged_schema = "block long, counts binary, vocabulary long"
    counted = blocks.join(
        map_groups(responses, "block", _merge_count_responses, merged_schema), "block"
    )
    counted, metrics = materialize_with_metrics(counted, vocabulary=F.sum("vocabulary"))
    return CountedCorpus(
        counted, order, totals["train_tokens"] or 0, metrics["vocabulary"] or 0
    )


def _map_blocks(blocks: DataFrame, order: int, func, schema: str) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (entry,) = batch.slice(i, 1).to_pylist()
                yield func(entry, Block(entry, order))

    return map_batches(repartition_evenly(blocks), process_partition, schema)


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, block_bytes: int
) -> Iterator[ColumnBatch]:
    """Write a partition's blocks and yield an index entry for each.

    Each task attempt writes its own file, so retries cannot invalidate the stored block index.
    """
    slices = slice_text_batches(batches, block_bytes)
    filename = uuid4().hex
    if (first := next(slices, None)) is None:
        return
    with task_files.publish(folder, filename) as stream:
        for batch in chain([first], slices):
            offset = stream.tell()
            serialized, lengths = _serialize(batch)
            yield {
                "file": [f"{folder}/{filename}"],
                "offset": [offset],
                "size": [stream.write(serialized)],
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[~batch["held_out"].to_numpy(False)].sum()],
            }


def _serialize(batch: pa.RecordBatch) -> tuple[pa.Buffer, np.ndarray]:
    words = Words(batch["text"], lower=True)
    ids, unique_words = words.numbered()
    # Words are never empty, so the empty string can safely represent the end token.
    vocabulary = chain([b""], unique_words.to_numpy(False))
    columns = {
        "doc_id": [batch["doc_id"].to_pylist()],
        "held_out": [batch["held_out"].to_pylist()],
        "word_keys": [
            (np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), "u8") | 1).tobytes()
        ],
        "tokens": [
            encode_varints(np.insert(ids + 1, words.bounds[1:], END_TOKEN))[0].tobytes()
        ],
    }
    return (
        pa.RecordBatch.from_pydict(columns, _STORED_BLOCK_SCHEMA).serialize(),
        words.counts + 1,
    )


def _build_count_requests(block_id: int, block: Block, num_shards: int) -> ColumnBatch:
    """Group a block's n-gram keys and local counts into one request per shard.

    Each shard covers a hash range, so its n-grams are contiguous after sorting.
    """
    keys = block.keys()
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    counts, count_offsets = encode_varints(
        np.concatenate([level.in_block for level in block.ngrams])[sort_order]
    )
    shard_ids = (((keys >> 32) * num_shards) >> 32).astype(np.int64)
    shard_offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
    key_bytes = (
        keys.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SHUFFLED_HASH_BYTES]
        .ravel()
    )
    return {
        "shard": shard_ids[shard_offsets[:-1]],
        "block": np.full(len(shard_offsets) - 1, block_id),
        "keys": to_binary_array(key_bytes, shard_offsets * _SHUFFLED_HASH_BYTES),
        "counts": to_binary_array(counts, count_offsets[shard_offsets]),
    }


def _aggregate_shard_counts(questions: pa.RecordBatch) -> ColumnBatch:
    """Sum a shard's counts by n-gram and return the corpus totals for each request.

    The first response also carries the shard's number of distinct training tokens.
    """
    key_bytes, key_offsets = byte_view(questions["keys"])
    keys = np.pad(
        key_bytes.reshape(-1, _SHUFFLED_HASH_BYTES),
        [(0, 0), (0, 8 - _SHUFFLED_HASH_BYTES)],
    )
    ngram_ids, unique_keys = pd.factorize(keys.view("<u8").ravel())
    totals = np.bincount(ngram_ids, decode_varints(byte_view(questions["counts"])[0]))
    counts, count_offsets = encode_varints(totals.astype(np.int64)[ngram_ids])
    vocab_sizes = np.zeros(len(questions), np.int64)
    vocab_sizes[0] = np.count_nonzero(totals[unique_keys & 1 == 1])
    return {
        "block": questions["block"],
        "shard": questions["shard"],
        "counts": to_binary_array(
            counts, count_offsets[key_offsets // _SHUFFLED_HASH_BYTES]
        ),
        "vocabulary": vocab_sizes,
    }


def _merge_count_responses(answers: pa.RecordBatch) -> ColumnBatch:
    return {
        "block": answers["block"][:1],
        "counts": [byte_view(answers.sort_by("shard")["counts"])[0].tobytes()],
        "vocabulary": [answers["vocabulary"].to_numpy().sum()],
    }
