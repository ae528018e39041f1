"""Count greedy WordPiece tokens in linear time, without materializing them.

The automaton follows Song et al., "Fast WordPiece Tokenization" (2021), except that each failure
link stores only the number of pieces it emits.
"""

from collections import deque
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from airloom.llm.arrays import lengths_to_offsets, count_true_per_row
from airloom.llm.tables import select_keyed_texts
from airloom.llm.tasks import ColumnBatch, map_texts
from airloom.llm.words import Words

_WORD_START, _MID_WORD = 0, 1


class Vocabulary(NamedTuple):
    """The word-initial and continuation pieces of a subword vocabulary."""

    initial: frozenset[str]
    continuing: frozenset[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece ``.model``, or a piece list with ``##`` before continuation pieces.

    SentencePiece marks word-initial pieces, and also allows any single character to start a word.
    """
    if not path.endswith(".model"):
        pieces = set(Path(path).read_text("utf-8").split("\n"))
        prefixed = {piece for piece in pieces if piece.startswith("##")}
        return Vocabulary(
            frozenset(pieces - prefixed), frozenset(piece[2:] for piece in prefixed)
        )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    ids = (
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    )
    pieces = set(map(model.id_to_piece, ids))
    prefixed = {piece for piece in pieces if piece.startswith("▁")}
    initial = {piece[1:] for piece in prefixed} | {
        piece for piece in pieces if len(piece) == 1
    }
    return Vocabulary(frozenset(initial), frozenset(pieces - prefixed))


class LongestMatchAutomaton:
    """A trie with failure links and separate roots for word-initial and continuation pieces.

    When no edge matches the next character, the longest matches in the consumed input are final.
    ``pops`` is their count, and ``failure`` is the node for the remaining suffix, or None.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(root, piece)
            for root, pieces in zip((_WORD_START, _MID_WORD), vocabulary)
            for piece in pieces
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _MID_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                link = (
                    (_MID_WORD, 1)
                    if node in terminal_nodes
                    else self._link(parent, character)
                )
                self._failure[node], self._pops[node] = link

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, piece_count = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                piece_count += pops[node]
                if (node := failure[node]) is None:
                    return 0
            node = edges[node][character]
        while node != _MID_WORD:
            piece_count += pops[node]
            if (node := failure[node]) is None:
                return 0
        return piece_count

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, node: int, character: str) -> tuple[int | None, int]:
        piece_count = 0
        while True:
            piece_count += self._pops[node]
            if (node := self._failure[node]) is None:
                return None, 0
            if character in self._edges[node]:
                return self._edges[node][character], piece_count


def count_word_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text.

    Words are separated by ASCII whitespace and may have any length. A word that cannot be tokenized
    counts as one unknown token. A null or empty text has zero counts. Each input row produces one
    output row, including null and duplicate ids. Other columns are ignored.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_tokens(batch: pa.RecordBatch) -> ColumnBatch:
        automaton = _build_automaton(broadcast_vocabulary.value)
        words = Words(batch["text"])
        word_ids, distinct_words = words.numbered()
        decoded_words = (
            word.decode(errors="replace") for word in distinct_words.to_numpy(False)
        )
        piece_counts = np.fromiter(map(automaton.count, decoded_words), np.int64)[
            word_ids
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_tokens": np.diff(
                lengths_to_offsets(np.maximum(piece_counts, 1))[words.bounds]
            ),
            "n_unknown": count_true_per_row(piece_counts == 0, words.bounds),
        }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_texts(
        select_keyed_texts(documents).drop("text_hash"), count_tokens, schema
    )


@lru_cache(maxsize=1)
def _build_automaton(vocabulary: Vocabulary) -> LongestMatchAutomaton:
    return LongestMatchAutomaton(vocabulary)
