"""Tests for best-fit packing, using sequential best-fit decreasing as the baseline."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from airloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    decode_token_ids,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)

RNG = random.Random(0)
LENGTHS = {
    "uniform": [RNG.randint(1, 1024) for _ in range(3000)],
    "mostly short": [min(int(RNG.lognormvariate(5, 1)) + 1, 1024) for _ in range(3000)],
    "one hot length": [1] * 20_000 + [600] * 30,
    "exact pairs": [700, 324, 513, 511] * 50,
}


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return table(spark, rows, "doc_id long, piece int, length long")


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(packed_rows, capacity):
    seq_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@pytest.fixture(scope="module")
def packings(spark, run_ahead):
    def pack_case(case):
        return pack_pieces(make_pieces_df(spark, LENGTHS[case]), 1024).collect()

    return run_ahead(test_as_tight_as_sequential_best_fit, pack_case)


@pytest.mark.parametrize("case", LENGTHS)
def test_as_tight_as_sequential_best_fit(packings, case):
    packed_rows = packings[case].result()
    lengths = LENGTHS[case]
    assert sorted((piece.doc_id, piece.length) for piece in packed_rows) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(packed_rows, 1024) <= 1.003 * count_best_fit_bins(
        lengths, 1024
    )


def test_selects_best_fit_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces_df = make_pieces_df(spark, [9, 8, 7, 6, 6, 6, 3, 3, 1])
    packed_rows = sorted(pack_pieces(pieces_df, 10).collect())
    sequences = defaultdict(list)
    for piece in packed_rows:
        sequences[piece.sequence_id].append(piece.length)
    assert sorted(sequences.values()) == [[6], [6], [6, 3], [7, 3], [8], [9, 1]]
    assert sorted(pack_pieces(pieces_df.coalesce(1), 10).collect()) == packed_rows


def test_sequences_preserve_all_document_tokens(spark, encoder, true_ids):
    packed_df = pack_pieces(
        split_into_pieces(
            make_documents_df(spark, make_edge_case_rows()), encoder, 512
        ),
        512,
    )
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert count_valid_sequences(packed_rows, 512) == len(sequences)

    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        token_ids = true_ids(text)
        for piece_idx, end in enumerate(reversed(range(len(token_ids), 0, -512))):
            start = max(end - 512, 0)
            expected[doc_id, piece_idx, start, tuple(token_ids[start:end])] += 1
    assert expected == Counter(
        (*row[:3], tuple(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in packed_rows
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    pieces_df = with_conflicting_columns(
        make_pieces_df(spark, [4, 6]).selectExpr("*", "'old' AS offset")
    )
    packed_rows = sorted(pack_pieces(pieces_df, 10).collect())
    assert [(row.sequence_id, row.offset) for row in packed_rows] == [(0, 6), (0, 0)]
    assert {row[name] for row in packed_rows for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_pieces(
        split_into_pieces(make_documents_df(spark, []), encoder, 8), 8
    ).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [None, 0, 5, 11]), 10)
