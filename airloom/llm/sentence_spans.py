"""Passage-level deduplication by matching spans of consecutive sentences."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from airloom.llm.arrays import offsets_to_row_indices
from airloom.llm.expressions import let
from airloom.llm.tables import DOCUMENT_KEY, select_keyed_texts, join_document_results
from airloom.llm.tasks import ColumnBatch, map_texts
from airloom.llm.words import Words, is_any_of
from airloom.operators.joins import salted_left_join
from airloom.sources.scratch import materialize

# Sentence terminators, and the closing punctuation that may follow them within the same word.
_TERMINATORS = b".!?"
_CLOSING_PUNCTUATION = b"\"')]"

# With 96 bits, the probability of any collision in a trillion distinct spans is under 1 in 100,000.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_SPAN_SCHEMA = (
    "doc_id long, text_hash long, hash_high long, hash_low int, "
    "start int, end int, seen_above boolean"
)
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Minimum span lengths that rule out coincidental matches.

    A run of sentences qualifies if it has at least ``sentences`` sentences and ``min_words`` words,
    or at least ``long_words`` words regardless of sentence count. A text's spans are the shortest
    qualifying run starting at each sentence and the shortest ending at each, so they cover a
    duplicate passage from end to end.

    With long sentences, a window of ``passage_words`` words may contain no qualifying run, so a
    duplicate would be missed. Such windows get a fallback span of ``long_words`` words, anchored at
    the longest word that leaves room for the span. Every duplicate selects the same anchor.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    passage_words: int = 50

    def __post_init__(self):
        if self.passage_words < self.long_words:
            raise ValueError("passage_words must be at least long_words")


def extract_sentence_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return one row per span with ``DOCUMENT_KEY``, a 96-bit hash, offsets and ``seen_above``.

    ``start`` and ``end`` are byte offsets. A sentence ends at a line break or at a word ending in
    ``.``, ``!`` or ``?``, and includes its trailing whitespace. Spans match if their words are
    equal. ``seen_above`` is true if a matching span starts earlier in the same text.
    """

    def extract_batch_spans(batch: pa.RecordBatch) -> ColumnBatch:
        words = Words(batch["text"])
        starts, stops = _word_ranges(words, rule)
        doc_idx = offsets_to_row_indices(words.bounds)[starts]
        digests = b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, stops)))
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        next_word_starts = np.append(words.starts, len(words.data))[stops]
        return {
            **{name: batch[name].take(doc_idx) for name in DOCUMENT_KEY},
            "hash_high": high,
            "hash_low": low.astype(np.int32),
            "start": words.starts[starts] - words.text_bounds[doc_idx],
            "end": np.minimum(next_word_starts, words.text_bounds[doc_idx + 1])
            - words.text_bounds[doc_idx],
            "seen_above": pd.DataFrame(
                {"text": doc_idx, "high": high, "low": low}
            ).duplicated(),
        }

    return map_texts(select_keyed_texts(documents), extract_batch_spans, _SPAN_SCHEMA)


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate spans from the documents, keeping the first occurrence of each.

    Occurrences are ordered by ``doc_id``, nulls last, then by position in the text. Rows with the
    same id are not deduplicated against each other. A later duplicate of ``rule.passage_words``
    words is always detected, even if it is not aligned with sentence boundaries.

    ``removed_spans`` lists the removed ranges as ``start`` and ``end`` UTF-8 byte offsets into the
    original text, overwriting any existing column of that name. All rows and other columns are
    preserved. Null text stays null, text shorter than a span is unchanged, and any longer text
    that duplicates an earlier one becomes empty.
    """
    spans = materialize(extract_sentence_spans(documents, rule))
    sort_key = coalesce("doc_id", lit(_MAX_DOC_ID))
    first_in_doc = spans.where(~col("seen_above")).drop("seen_above")
    span_stats = first_in_doc.groupBy(*_HASH_COLUMNS).agg(
        F.min(sort_key).alias("first"), count("*").alias("holders")
    )
    # Use a sort-merge join: shared spans are too large a part of any corpus to broadcast.
    shared_spans = materialize(span_stats.where("holders > 1").drop("holders")).hint(
        "merge"
    )
    cross_doc_duplicates = salted_left_join(
        first_in_doc, shared_spans, _HASH_COLUMNS
    ).where(sort_key > col("first"))

    span_cols = [*DOCUMENT_KEY, struct("start", "end").alias("span")]
    duplicates = cross_doc_duplicates.select(*span_cols).union(
        spans.where("seen_above").select(*span_cols)
    )
    duplicates_by_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
        collect_set("span").alias("spans")
    )
    joined = join_document_results(
        documents,
        duplicates_by_doc.select(
            *DOCUMENT_KEY, _merge_spans(col("spans")).alias("cuts")
        ),
    )

    text = col("row.text").cast("string")
    removed_spans = col("cuts")
    cleaned_text = when(removed_spans.isNull(), text).otherwise(
        _remove_byte_ranges(text, removed_spans)
    )
    row = col("row").withField("text", cleaned_text)
    row = row.withField("removed_spans", coalesce(removed_spans, array()))
    return joined.select(row.alias("row")).select("row.*")


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return word offsets such that sentence i covers ``bounds[i]:bounds[i + 1]``."""
    last_byte, prev_byte = (
        words.data[np.maximum(words.ends - n, words.starts)] for n in (1, 2)
    )
    is_boundary = np.zeros(len(last_byte) + 1, bool)
    is_boundary[1:] = is_any_of(
        np.where(is_any_of(last_byte, _CLOSING_PUNCTUATION), prev_byte, last_byte),
        _TERMINATORS,
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _word_ranges(words: Words, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start and exclusive stop word indices, in order of occurrence."""
    sentence_ranges = _sentence_runs(words, rule)
    starts, stops = np.concatenate(
        [sentence_ranges, _partial_runs(words, rule, *sentence_ranges)], axis=1
    )
    radix = len(words.starts) + 1
    range_keys = np.sort(starts * radix + stops)
    return np.divmod(range_keys[np.diff(range_keys, prepend=-1) > 0], radix)


def _sentence_runs(words: Words, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    bounds = _sentence_bounds(words)
    doc_bounds = np.searchsorted(bounds, words.bounds)
    doc_idx = offsets_to_row_indices(doc_bounds)
    starts = np.arange(len(doc_idx))
    stops = starts + 1

    def search_forward(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[starts] + n_words)

    def search_backward(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[stops] - n_words, "right") - 1

    forward_stops = np.maximum(starts + rule.sentences, search_forward(rule.min_words))
    forward_stops = np.minimum(forward_stops, search_forward(rule.long_words))
    backward_starts = np.minimum(
        stops - rule.sentences, search_backward(rule.min_words)
    )
    backward_starts = np.maximum(backward_starts, search_backward(rule.long_words))
    forward_valid = forward_stops <= doc_bounds[doc_idx + 1]
    backward_valid = backward_starts >= doc_bounds[doc_idx]
    span_starts = np.append(starts[forward_valid], backward_starts[backward_valid])
    return (
        bounds[span_starts],
        bounds[np.append(forward_stops[forward_valid], stops[backward_valid])],
    )


def _partial_runs(
    words: Words, rule: SpanRule, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a fallback span for each passage that strictly contains none of the given spans."""
    n_words = len(words.starts)
    max_offset = rule.passage_words - rule.long_words
    min_stops = np.full(n_words + 1, n_words + rule.passage_words)
    np.minimum.at(min_stops, starts, stops)
    min_stops = np.minimum.accumulate(min_stops[::-1])[::-1]
    passage_stops = np.arange(n_words) + rule.passage_words
    in_bounds = passage_stops <= np.repeat(words.bounds[1:], words.counts)
    uncovered = np.flatnonzero(in_bounds & (min_stops[1:] >= passage_stops))

    lengths = words.ends - words.starts
    anchors = uncovered
    for offset in range(1, max_offset + 1):
        anchors = np.where(
            lengths[uncovered + offset] > lengths[anchors], uncovered + offset, anchors
        )
    span_starts = anchors[np.diff(anchors, prepend=-1) > 0]
    return span_starts, span_starts + rule.long_words


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint intervals.

    Starts and ends are sorted independently, so a gap exists wherever an end precedes the next
    start.
    """

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def merge_sorted(intervals: Column) -> Column:
        first_spans = F.filter(
            intervals, lambda span, i: has_gap(get(intervals, i - 1), span)
        )
        last_spans = F.filter(
            intervals, lambda span, i: has_gap(span, get(intervals, i + 1))
        )
        return zip_with(first_spans["start"], last_spans["end"], make_span)

    return let(
        zip_with(sort_array(spans["start"]), sort_array(spans["end"]), make_span),
        merge_sorted,
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], length(data))
        parts = zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return array_join(parts.cast("array<string>"), "")

    return let(text.cast("binary"), concat_remaining)
