"""Near-duplicate document detection using SimHash (Charikar, 2002) over word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from airloom.llm.arrays import concat_ranges
from airloom.llm.byte_index import MAX_SHARD_SIZE, link_fingerprints
from airloom.llm.tables import DOCUMENT_KEY, select_keyed_texts, join_document_results
from airloom.llm.tasks import ColumnBatch, map_texts
from airloom.llm.words import Words
from airloom.operators.components import connected_components
from airloom.operators.joins import Lookup
from airloom.sources.scratch import materialize, materialize_with_metrics

SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_simhash_fingerprints(
    documents: DataFrame, shingle_words: int = 3
) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and the 64-bit ``fingerprint`` of each full, ASCII-lowercased text.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Text shorter than ``shingle_words`` is treated as a single shingle. Null text or text with no
    words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> ColumnBatch:
        words = Words(batch["text"], lower=True)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        doc_idx = np.repeat(np.arange(len(batch)), shingle_counts)
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        shingles = words.phrases(
            starts, np.minimum(starts + shingle_words, words.bounds[doc_idx + 1])
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        fingerprints = np.zeros((len(batch), 8), np.uint8)
        for position, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                doc_idx * 256 + byte, minlength=len(batch) * 256
            ).reshape(-1, 256)
            is_set = 2 * (histogram @ _BYTE_TO_BITS) > shingle_counts[:, None]
            fingerprints[:, position] = np.packbits(is_set, bitorder="little")
        return {name: batch[name] for name in DOCUMENT_KEY} | {
            "fingerprint": fingerprints.view("<i8").ravel()
        }

    schema = "doc_id long, text_hash long, fingerprint long"
    return map_texts(select_keyed_texts(documents), fingerprint_batch, schema)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Add near-duplicate group columns to the output of :func:`compute_simhash_fingerprints`.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    forms a group. ``component_id`` is the group's smallest ``doc_id`` (null only if all its ids are
    null), and ``group_size`` is its row count. ``is_first`` flags the document with that id, with
    ties broken by text hash. Returns one row per input row. Other columns are ignored.
    """
    fingerprints = materialize(compute_simhash_fingerprints(documents, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    nodes = materialize(nodes)
    components = connected_components(
        link_fingerprints(nodes, max_distance, max_shard_size)
    )
    joined = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )

    isolated_key = when(isnull("component"), col("fingerprint")).alias("alone")
    members = joined.filter(isnotnull("component") | (col("size") > 1))
    members = materialize(
        members.withColumn("component", struct("component", isolated_key))
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    fingerprint_groups = Lookup(groups, ["component"]).attach(
        members.select("fingerprint", "component")
    )

    canonical_key = coalesce("first", sort_key)
    return (
        Lookup(fingerprint_groups.drop("component"), ["fingerprint"])
        .attach(fingerprints)
        .select(
            *fingerprints.columns,
            canonical_key["doc_id"].alias("component_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (canonical_key == sort_key).alias("is_first"),
        )
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the first row of each group from :func:`group_near_duplicates`, preserving all columns.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    groups = group_near_duplicates(documents, **kwargs).filter("group_size > 1")
    canonical_counts = groups.groupBy(*DOCUMENT_KEY).agg(
        count_if("is_first").alias("firsts")
    )
    canonical_counts, metrics = materialize_with_metrics(
        canonical_counts.filter("firsts != 1"), most=F.max("firsts")
    )
    joined = join_document_results(documents, canonical_counts)
    deduplicated = joined.filter(isnull("firsts")).select("row")
    if metrics["most"]:
        ties = joined.filter("firsts > 1").groupBy(*DOCUMENT_KEY)
        deduplicated = deduplicated.union(
            ties.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")
