"""Tests for WordPiece counts against the greedy matcher of the ``tokenizers`` library."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from airloom.llm.queries import WORD_PIECE_FILE
from airloom.llm.tokenizing import vocabulary_path
from airloom.llm.word_pieces import (
    LongestMatchAutomaton,
    Vocabulary,
    count_word_pieces,
    read_vocabulary,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, split_words

VOCABULARY_STRATEGY = st.frozensets(st.text("abc", min_size=1, max_size=4), max_size=25)


def make_greedy_matcher(vocabulary):
    """Build a reference piece counter. Space is a safe continuation prefix as no word contains it."""
    pieces = [
        " ",
        *vocabulary.initial,
        *(f" {piece}" for piece in vocabulary.continuing),
    ]
    piece_to_id = {piece: i for i, piece in enumerate(pieces)}
    model = WordPiece(piece_to_id, unk_token=" ", continuing_subword_prefix=" ")
    return lambda word: sum(token.value != " " for token in model.tokenize(word))


@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=10),
)
@settings(deadline=None, max_examples=300)
def test_counts_match_greedy_reference_for_any_vocabulary(initial, continuing, words):
    vocabulary = Vocabulary(initial, continuing)
    count = LongestMatchAutomaton(vocabulary).count
    reference_count = make_greedy_matcher(vocabulary)
    assert list(map(count, words)) == list(map(reference_count, words))


def test_handles_quadratic_worst_case_of_greedy_matching():
    pieces = frozenset({"a", "a" * 2000 + "b"})
    assert (
        LongestMatchAutomaton(Vocabulary(pieces, pieces)).count("a" * 500_000)
        == 500_000
    )


def test_document_counts_match_reference_with_public_vocabulary(spark):
    vocabulary = read_vocabulary(vocabulary_path(WORD_PIECE_FILE))
    reference_count = make_greedy_matcher(vocabulary)
    rows = [row for row in make_edge_case_rows() if row[1] != "x" * 30_000] + [
        (50, "ab\U000e0041c fine")
    ]

    def make_expected_row(doc_id, text):
        counts = list(map(reference_count, split_words(text)))
        return doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)

    actual = count_word_pieces(make_documents_df(spark, rows), vocabulary).collect()
    assert Counter(map(tuple, actual)) == Counter(
        make_expected_row(*row) for row in rows
    )
    assert (50, 2, 2, 1) in actual


def test_handles_text_vocabulary_long_word_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n##a\nable\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    documents_df = make_documents_df(
        spark, [(1, "unable able unab un" + "a" * 30_000), (2, None)]
    )
    actual = count_word_pieces(documents_df, vocabulary).collect()
    assert sorted(actual) == [(1, 4, 30_005, 1), (2, 0, 0, 0)]
    assert count_word_pieces(make_documents_df(spark, []), vocabulary).isEmpty()
