"""Document scoring with a smoothed n-gram model represented as a weighted backoff automaton.

The model interpolates each context's relative frequencies with the next lower order (Jelinek and
Mercer, 1980), down to a unigram model with additive smoothing. Interpolation weights depend on the
context count and are fitted by leave-one-out estimation over the training tokens.

Contexts are the automaton's states and observed n-grams are its arcs. Any other word follows the
state's failure arc, weighted by the remaining probability mass (Allauzen, Mohri and Roark, 2003).
Each block of documents uses the corpus counts to build only the part of the automaton it can reach.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airloom.llm.arrays import lengths_to_offsets, count_true_per_row
from airloom.llm.ngram_counts import (
    BLOCK_BYTES,
    END_TOKEN,
    Block,
    CountedCorpus,
    Ngrams,
    count_ngrams,
)
from airloom.llm.tables import select_keyed_texts
from airloom.llm.tasks import ColumnBatch

PSEUDO_COUNT = 0.5

_ROOT = 0
_LANE_TOKENS = 256

# Contexts are bucketed by the bit length of their count. An n-gram's gain (probability ratio) over
# its suffix is bucketed in quarter bits. Candidate interpolation weights span odds 1:1,000 to 20:1.
_NUM_COUNT_BUCKETS = 64
_GAIN_GRID = 2.0 ** (np.arange(-160, 161) / 4)
_INTERPOLATION_WEIGHT_GRID = 1 / (1 + 1 / np.geomspace(0.001, 20, 100))


@dataclass(frozen=True)
class Smoothing:
    """Corpus totals and interpolation weights (``trust``) per count bucket, for orders 2 and up."""

    train_tokens: int
    vocabulary: int
    trust: tuple[np.ndarray, ...] = ()

    def probabilities(
        self, ngrams: list[Ngrams], left_out: int = 0
    ) -> list[np.ndarray]:
        """Return the conditional probability of each n-gram's last word, for each fitted order."""
        counts = [np.maximum(level.in_corpus - left_out, 0) for level in ngrams]
        smoothed_total = max(self.train_tokens - left_out, 0) + PSEUDO_COUNT * (
            self.vocabulary + 1
        )
        probs = [(counts[0] + PSEUDO_COUNT) / smoothed_total]
        for bucket_weights, level, ngram_counts, lower_counts in zip(
            self.trust, ngrams[1:], counts[1:], counts
        ):
            weight = bucket_weights[_bucketize_counts(lower_counts)][level.context]
            context_counts = lower_counts[level.context]
            frequency = ngram_counts / np.maximum(context_counts, 1)
            probs.append(weight * frequency + (1 - weight) * probs[-1][level.suffix])
        return probs


class BackoffAutomaton:
    """A backoff automaton over a block's n-grams, with log10 probabilities as arc weights."""

    def __init__(self, ngrams: list[Ngrams], smoothing: Smoothing):
        self._order = len(ngrams)
        self._words = len(ngrams[0].keys)
        # States for contexts of length n start at state_offsets[n]. The root is the empty context.
        state_offsets = lengths_to_offsets(
            [1, *(len(level.keys) for level in ngrams[:-1])]
        )
        start_state = state_offsets[1] + END_TOKEN if self._order > 1 else _ROOT
        arcs, failure_arcs = [], [([_ROOT], [0.0])]
        for n, (level, probability) in enumerate(
            zip(ngrams, smoothing.probabilities(ngrams)), 1
        ):
            target = backoff_state = state_offsets[n - 1] + level.suffix
            if n < self._order:
                target = state_offsets[n] + np.arange(len(level.keys))
                interpolation_weights = smoothing.trust[n - 1][
                    _bucketize_counts(level.in_corpus)
                ]
                failure_arcs.append(
                    (backoff_state, np.log10(1 - interpolation_weights))
                )
            arc_key = (state_offsets[n - 1] + level.context) * self._words + level.word
            target = np.where(level.word == END_TOKEN, start_state, target)
            # The root also accepts unknown words, so backoff always terminates.
            has_arc = (level.in_corpus > 0) | (n == 1)
            arcs.append(
                (arc_key[has_arc], target[has_arc], np.log10(probability[has_arc]))
            )
        arc_keys, self._arc_target, self._arc_weight = map(np.concatenate, zip(*arcs))
        self._failure_target, self._failure_weight = map(
            np.concatenate, zip(*failure_arcs)
        )
        self._arcs = pd.Index(arc_keys)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability from a single left-to-right traversal.

        Traversal is vectorized across fixed-size lanes. Each lane first replays the last tokens
        of the previous lane, so it starts in exactly the state where that lane ends.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END_TOKEN
        )
        lanes = sliding_window_view(padded, overlap + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT)
        weights = [self._advance(states, words) for words in lanes.T]
        return np.column_stack(weights[overlap:]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self._arcs.get_indexer(states[pending] * self._words + words[pending])
            matched = pending[arc >= 0]
            matched_arcs = arc[arc >= 0]
            pending = pending[arc < 0]
            weights[matched] += self._arc_weight[matched_arcs]
            states[matched] = self._arc_target[matched_arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return weights


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each full text with a model trained on all documents where ``held_out`` is not true.

    Texts are tokenized into ASCII-lowercased words followed by an end token. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (corpus total), ``base_score`` (unigram log10 probability), ``score`` (n-gram log10
    probability) and the n-gram ``perplexity``.

    A null or empty text yields only the end token. Every input row is counted and scored, including
    those with null or duplicate ids. With no training data, all tokens map to the unknown token, so
    scores are 0. Other columns are ignored, though ``held_out`` may reference them.
    """
    texts = select_keyed_texts(
        documents, coalesce(held_out, lit(False)).alias("held_out")
    )
    corpus = count_ngrams(texts.drop("text_hash"), order, block_bytes)
    return score_corpus(corpus, fit_smoothing(corpus))


def fit_smoothing(corpus: CountedCorpus) -> Smoothing:
    """Fit interpolation weights one order at a time by maximizing leave-one-out likelihood."""
    smoothing = Smoothing(corpus.train_tokens, corpus.vocabulary)
    while len(smoothing.trust) < corpus.order - 1:
        block_histograms = corpus.map_blocks(
            partial(_build_gain_histogram, smoothing), "cell int, tokens double"
        )
        histogram = np.zeros((_NUM_COUNT_BUCKETS, len(_GAIN_GRID)))
        for cell, token_count in (
            block_histograms.groupBy("cell").sum("tokens").collect()
        ):
            histogram.flat[cell] = token_count
        log_likelihood = histogram @ np.log(
            np.outer(_GAIN_GRID, _INTERPOLATION_WEIGHT_GRID)
            + 1
            - _INTERPOLATION_WEIGHT_GRID
        )
        # A prior equivalent to four tokens regularizes sparse and empty buckets.
        bucket_weights = _INTERPOLATION_WEIGHT_GRID[
            np.argmax(
                log_likelihood
                + np.log(
                    _INTERPOLATION_WEIGHT_GRID * (1 - _INTERPOLATION_WEIGHT_GRID) ** 3
                ),
                axis=1,
            )
        ]
        bucket_weights[_bucketize_counts(0)] = 0
        smoothing = replace(smoothing, trust=(*smoothing.trust, bucket_weights))
    return smoothing


def score_corpus(corpus: CountedCorpus, smoothing: Smoothing) -> DataFrame:
    """Score an already counted corpus. See :func:`score_documents` for the output schema."""

    def score_block(block: Block) -> ColumnBatch:
        def sum_per_document(weights: np.ndarray) -> np.ndarray:
            return np.add.reduceat(weights, block.bounds[:-1])

        (unigram_probs,) = smoothing.probabilities(block.ngrams[:1])
        return {
            "doc_id": block.doc_id,
            "held_out": block.held_out,
            "n_tokens": np.diff(block.bounds),
            "n_known": count_true_per_row(
                block.ngrams[0].in_corpus[block.tokens] > 0, block.bounds
            ),
            "train_tokens": np.full(len(block.doc_id), smoothing.train_tokens),
            "base_score": sum_per_document(np.log10(unigram_probs)[block.tokens]),
            "score": sum_per_document(
                BackoffAutomaton(block.ngrams, smoothing).traverse(block.tokens)
            ),
        }

    scores = corpus.map_blocks(
        score_block,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _build_gain_histogram(smoothing: Smoothing, block: Block) -> ColumnBatch:
    """Count the block's training tokens by count bucket and gain, for the next order to fit."""
    lower_level, level = block.ngrams[len(smoothing.trust) :][:2]
    train_idx = np.flatnonzero(level.in_block)
    context_counts = lower_level.in_corpus[level.context[train_idx]] - 1
    frequency = (level.in_corpus[train_idx] - 1) / np.maximum(context_counts, 1)
    gain = (
        frequency
        / smoothing.probabilities(block.ngrams, left_out=1)[-1][level.suffix[train_idx]]
    )
    gain_buckets = np.rint(
        4 * np.log2(np.clip(gain, _GAIN_GRID[0], _GAIN_GRID[-1]) / _GAIN_GRID[0])
    ).astype(np.int64)
    histogram = np.bincount(
        _bucketize_counts(context_counts) * len(_GAIN_GRID) + gain_buckets,
        level.in_block[train_idx],
    )
    return {"cell": np.flatnonzero(histogram), "tokens": histogram[histogram > 0]}


def _bucketize_counts(counts: np.ndarray | int) -> np.ndarray:
    return np.frexp(counts)[1]
