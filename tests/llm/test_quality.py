"""Test rule statistics against a Python reference, and the isolation forest on held-out labels."""

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from airloom.llm.isolation_forest import IsolationForest
from airloom.llm.quality import calibrate_threshold, evaluate_quality, filter_by_quality
from airloom.llm.tables import read_corpus_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)


def make_quality_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def compute_reference_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
        not base_failed,
    )


def test_falls_back_to_base_rules_without_labels(spark):
    half_repeated = "a b c d e " * 6 + " ".join(f"w{i}" for i in range(30))
    rows = [
        *make_edge_case_rows(),
        (20, make_random_text(0, 49)),
        (21, make_random_text(0, 50)),
        (22, half_repeated),
        (23, "e " + half_repeated),
    ]
    rows += [(30 + i, make_random_text(i, 300, "ab")) for i in range(10)]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    quality_df = evaluate_quality(
        make_documents_df(spark, rows), make_quality_labels_df(spark, [])
    ).select(columns.split())
    assert Counter(map(tuple, quality_df.collect())) == Counter(
        (doc_id, *compute_reference_stats(text)) for doc_id, text in rows
    )


def test_anomaly_scores_increase_with_distance_from_mean():
    forest = IsolationForest(np.random.default_rng(0).normal(size=(1000, 3)))
    scores = forest.scores(np.outer([0, 1.5, 3, 6, 50], np.ones(3)))
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 < 0.85 < scores[-1]


def test_threshold_is_midway_between_classes_despite_label_noise(spark):
    rows = [
        (True, 0.3),
        (True, 0.3),
        (True, 0.4),
        (False, 0.1),
        (False, 0.8),
        (False, 0.9),
    ]
    threshold = calibrate_threshold(
        table(spark, rows, "is_good boolean, anomaly_score double")
    )
    assert abs(threshold - 0.6) < 0.005


def test_predictions_match_held_out_labels(spark, network_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, network_dir, name) for name in ("documents", "labels")
    )
    is_training = col("doc_id") % 2 == 0
    quality_df = evaluate_quality(docs_df, labels_df.where(is_training)).where(
        "NOT base_failed"
    )
    retention = (
        quality_df.join(labels_df.where(~is_training), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert retention[1] > 0.98 and retention[0] < 0.05


def test_removes_low_quality_documents_and_preserves_columns(spark):
    good_rows = [(doc_id, make_random_text(doc_id, 200)) for doc_id in range(80)]
    good_rows += [good_rows[0], (None, make_random_text(500, 200))]
    bad_rows = [
        (doc_id, make_random_text(doc_id, 200).replace(" ", "$$$ "))
        for doc_id in (100, 101, 102, 1, None)
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(2, 60)),
        (100, 0),
        (101, 0),
        (101, 1),
        (None, 0),
        (3, None),
    ]
    filtered_df = filter_by_quality(
        make_documents_df(spark, [*good_rows, *bad_rows, (7, None)]),
        make_quality_labels_df(spark, labels),
    )
    assert Counter(filtered_df.collect()) == Counter(
        make_documents_df(spark, good_rows).collect()
    )
    assert filtered_df.columns == make_documents_df(spark, []).columns


def test_empty_input_and_null_text_return_no_rows(spark):
    for rows in ([], [(1, None)]):
        assert filter_by_quality(
            make_documents_df(spark, rows), make_quality_labels_df(spark, [(1, 1)])
        ).isEmpty()
