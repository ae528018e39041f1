"""Quality filtering: two fixed-threshold rules, then an isolation forest over text statistics."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, isnull, lit

from airloom.llm import words as text_bytes
from airloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    count_true_per_row,
)
from airloom.llm.isolation_forest import IsolationForest
from airloom.llm.tables import (
    DOCUMENT_KEY,
    bounded_sample,
    select_keyed_texts,
    join_document_results,
)
from airloom.llm.tasks import ColumnBatch, map_batches, map_texts
from airloom.llm.words import WHITE_SPACE, Words
from airloom.sources.scratch import materialize

# Maps each numerator column to its denominator. The ratios are the isolation forest's features.
RATIO_DENOMINATORS = {
    "word_chars": "n_words",
    "n_symbols": "n_words",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_letterless_words": "n_words",
    "n_plain_endings": "n_words",
    "n_capitals": "word_chars",
    "n_digits": "word_chars",
    "n_marks": "word_chars",
}
COUNT_COLUMNS = ["n_words", *RATIO_DENOMINATORS, "n_lines"]

SYMBOLS = b"#*$%&|<>"

_SCORE_STEPS = 1000
_STATISTICS_SCHEMA = ", ".join(
    f"{name} long" for name in (*DOCUMENT_KEY, *COUNT_COLUMNS)
)


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and ``COUNT_COLUMNS`` for each document's full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words in a
    repeated trigram, ``n_plain_endings`` words that end in a letter, and ``n_marks`` ASCII
    punctuation. Non-ASCII characters are treated as letters. All counts are zero for null or
    empty text.
    """
    return map_texts(
        select_keyed_texts(documents), _compute_batch_statistics, _STATISTICS_SCHEMA
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_fit_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Score each document and flag whether it passes the quality filter.

    Returns the columns of :func:`compute_rule_statistics` plus ``base_failed``, ``anomaly_score``,
    ``threshold`` and ``kept``.

    A document fails the base rules if it has too few words or too many repeated words. Otherwise
    it is kept if its anomaly score is below the threshold. ``labels`` (``doc_id``, and ``quality``
    1 or 0) is the training data: the forest is fitted on at most ``max_fit_rows`` good documents,
    and the threshold minimizes misclassifications over all labelled documents.

    Labels containing a null are ignored, and a document with conflicting labels is treated as bad.
    With no good examples, every score is 0 and only the base rules apply. Returns one row per
    input row, including null and duplicate ids. Other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    statistics = materialize(compute_rule_statistics(documents))
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") > 0).alias("is_good"))

    positives = statistics.where(~base_failed).join(
        doc_labels.where("is_good"), "doc_id"
    )
    examples = bounded_sample(
        materialize(positives.select("doc_id", _build_feature_vector())), max_fit_rows
    ).collect()
    features = np.array([example.point for example in examples])
    forest = IsolationForest(features, seed=seed) if examples else None

    scored = materialize(_with_anomaly_scores(statistics, forest))
    threshold = calibrate_threshold(
        scored.where(~base_failed).join(doc_labels, "doc_id")
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "threshold": lit(threshold),
            "kept": ~base_failed & (col("anomaly_score") < threshold),
        }
    )


def filter_by_quality(documents: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    rejected = evaluate_quality(documents, labels, **kwargs).where("NOT kept")
    rejected_keys = rejected.select(*DOCUMENT_KEY, "kept").distinct()
    return (
        join_document_results(documents, rejected_keys)
        .where(isnull("kept"))
        .select("row.*")
    )


def calibrate_threshold(labelled_scores: DataFrame) -> float:
    """Return the ``anomaly_score`` rejection threshold that minimizes errors against ``is_good``.

    Ties are broken by taking the middle candidate, which leaves the widest margin on both sides.
    """
    score_bin = floor(col("anomaly_score") * _SCORE_STEPS).alias("step")
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, bin_idx, count in (
        labelled_scores.groupBy("is_good", score_bin).count().collect()
    ):
        histogram[int(is_good), bin_idx] = count
    false_positives, true_positives = histogram.cumsum(axis=1)
    errors = false_positives - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return (int(best_bins[len(best_bins) // 2]) + 1) / _SCORE_STEPS


def _build_feature_vector() -> Column:
    ratios = (
        col(numerator) / greatest(denominator, lit(1))
        for numerator, denominator in RATIO_DENOMINATORS.items()
    )
    return array(*ratios).alias("point")


def _with_anomaly_scores(
    statistics: DataFrame, forest: IsolationForest | None
) -> DataFrame:
    if forest is None:
        return statistics.withColumn("anomaly_score", lit(0.0))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            features = (
                batch["point"].flatten().to_numpy().reshape(-1, len(RATIO_DENOMINATORS))
            )
            columns = dict(zip(batch.column_names, batch.columns))
            yield columns | {"anomaly_score": forest.scores(features)}

    schema = f"{_STATISTICS_SCHEMA}, anomaly_score double"
    return map_batches(
        statistics.select("*", _build_feature_vector()), score_batches, schema
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> ColumnBatch:
    words = Words(batch["text"])
    data = words.data
    is_letter = text_bytes.is_ascii_letter(data) | (data >= 0x80)
    is_digit = text_bytes.in_range(data, "0", "9")
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.bounds])

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return count_true_per_row(mask, words.text_bounds)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return count_true_per_row(mask, words.bounds)

    return {
        **{name: batch[name] for name in DOCUMENT_KEY},
        **_count_lines(batch["text"]),
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(text_bytes.is_continuation(data)),
        "n_symbols": count_bytes(text_bytes.is_any_of(data, SYMBOLS)),
        "n_repeat_words": count_words(_in_repeated_triple(words)),
        "n_letterless_words": count_words(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
        "n_plain_endings": count_words(is_letter[words.ends - 1]),
        "n_capitals": count_bytes(text_bytes.in_range(data, "A", "Z")),
        "n_digits": count_bytes(is_digit),
        "n_marks": count_bytes(
            text_bytes.in_range(data, "!", "~") & ~is_letter & ~is_digit
        ),
    }


def _count_lines(texts: pa.Array) -> ColumnBatch:
    lines = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), f"[^{WHITE_SPACE}]")
    doc_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(doc_idx * len(line_ids) + line_ids).duplicated()
    return {
        "n_lines": np.bincount(doc_idx, minlength=len(texts)),
        "n_dup_lines": np.bincount(doc_idx[is_duplicate], minlength=len(texts)),
    }


def _in_repeated_triple(words: Words) -> np.ndarray:
    word_ids, vocabulary = words.numbered()
    doc_idx = offsets_to_row_indices(words.bounds)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    # Each pass extends the n-grams by one word and keeps those that still repeat in their document.
    ngram_ids = doc_idx[starts]
    for offset in range(3):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(vocabulary) + word_ids[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
