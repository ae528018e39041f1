"""Test the n-gram automaton's scores against a pure-Python interpolated language model."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airloom.llm.language_model import fit_smoothing, score_corpus, score_documents
from airloom.llm.ngram_counts import count_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)

END_TOKEN = ""


def make_markov_text(seed, n_words):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state = random.Random(seed), 0
    return " ".join(
        f"W{(state := (3 * state + rng.randint(1, 2)) % 41)}" for _ in range(n_words)
    )


def extract_ngrams(text, order):
    tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
    return [tokens[max(i - order + 1, 0) : i + 1] for i in range(1, len(tokens))]


def score_texts(spark, texts, held_out_ids, order):
    docs = [
        (doc_id, text or "", doc_id in held_out_ids)
        for doc_id, text in enumerate(texts)
    ]
    docs = table(spark, docs, "doc_id long, text string, held_out boolean")
    corpus = count_ngrams(docs, order, block_bytes=3000)
    smoothing = fit_smoothing(corpus)
    return score_corpus(corpus, smoothing).orderBy("doc_id").collect(), smoothing


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_interpolation_formula(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            make_markov_text(i, 7 * i) + " " + make_random_text(i, 30, "aB")
            for i in range(60)
        ),
    ]
    held_out_ids = set(range(1, len(texts), 3))
    scored_rows, smoothing = score_texts(spark, texts, held_out_ids, order)

    training_texts = (
        text for doc_id, text in enumerate(texts) if doc_id not in held_out_ids
    )
    training_ngrams = (
        ngram for text in training_texts for ngram in extract_ngrams(text, order)
    )
    counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / smoothed_total
        context_count = counts[ngram[:-1]]
        weight = smoothing.trust[len(ngram) - 2][context_count.bit_length()]
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    for row, text in zip(scored_rows, texts, strict=True):
        ngrams = extract_ngrams(text, order)
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(ngrams),
            n_known,
            sum(unigram_counts),
        )
        assert row.base_score == pytest.approx(
            sum(log10(probability(n[-1:])) for n in ngrams)
        )
        assert row.score == pytest.approx(sum(log10(probability(n)) for n in ngrams))


def test_text_probabilities_sum_to_one(spark):
    training_texts = ["a", "", "a a", "", "a", ""] * 30
    possible_texts = [
        " ".join("ab"[bits >> i & 1] for i in range(length))
        for length in range(11)
        for bits in range(2**length)
    ]
    scored_rows, _ = score_texts(
        spark, [*possible_texts, *training_texts], range(len(possible_texts)), 3
    )
    assert 0.9999 < sum(10**row.score for row in scored_rows if row.held_out) <= 1


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark):
    texts = [make_markov_text(seed, 200) for seed in range(50)]
    texts.append(" ".join(np.random.default_rng(0).permutation(texts[-1].split())))
    scores_df = score_documents(
        make_documents_df(spark, enumerate(texts)), col("doc_id") >= 49
    )
    original, shuffled = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert (
        original.perplexity < 2.5
        and original.score > original.base_score > shuffled.score
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], make_edge_case_rows()], ids=["none", "null", "odd"]
)
def test_scores_every_row_without_training_data(spark, rows):
    scored_rows = score_documents(make_documents_df(spark, rows), lit(True)).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.n_known, row.score) for row in scored_rows
    ) == Counter((doc_id, len(split_words(text)) + 1, 0, 0) for doc_id, text in rows)
