"""Tests for Simple-8b encoding and token file round trips."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airloom.llm import simple8b
from airloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    make_documents_df,
    decode_token_ids,
    make_edge_case_rows,
    make_random_text,
)

ROWS = [
    *make_edge_case_rows(),
    *((-(7**i), make_random_text(i, 40)) for i in range(20)),
]


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700))),
    st.sampled_from([0, 15, 60]),
)
@settings(deadline=None)
def test_ids_round_trip_in_full_and_per_block(runs, escape_bits):
    rng = np.random.default_rng(0)
    ids = np.array(
        [n for bits, count in runs for n in rng.integers(0, 2**bits, count)], "<u4"
    )
    packed = simple8b.encode(ids, escape_bits)
    assert simple8b.decode(packed).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.IDS_PER_BLOCK)):
        decoded_block = simple8b.decode(packed, block, block + 1)
        assert (
            decoded_block.tolist()
            == ids[start : start + simple8b.IDS_PER_BLOCK].tolist()
        )


def test_words_pack_maximum_codes_for_bit_width():
    packed = simple8b.encode(
        np.array([0] * 60 + [4094] * 5 + [1, 2, 50_000, 20_000, 9], "<u4")
    )
    assert simple8b.SELECTOR_COUNTS[packed.words >> 60].tolist() == [60, 5, 4, 1]
    assert int(packed.words[2]) == 12 << 60 | 2 | 3 << 15 | 0 << 30 | 20_001 << 45
    assert packed.escapes.tolist() == [50_000]


@pytest.fixture
def folder(spark, configure, encoder, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    write_token_files(
        make_documents_df(spark, ROWS), str(tmp_path / "100% tokens"), encoder
    )
    return tmp_path / "100% tokens"


def test_documents_and_ranges_round_trip_in_doc_id_order(spark, folder, true_ids):
    assert len(list(folder.glob("*.s8b"))) > 3
    stored = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert Counter(
        (row.doc_id, *decode_token_ids(row.ids)) for row in stored
    ) == Counter((doc_id, *true_ids(text)) for doc_id, text in ROWS)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    token_ids = decode_token_ids(b"".join(row.ids for row in stored))
    parts = read_token_range(spark, str(folder), 1500, 9000).orderBy("start").collect()
    assert (
        decode_token_ids(b"".join(part.ids for part in parts)) == token_ids[1500:9000]
    )


def test_rejects_overwrite_and_detects_corruption(spark, folder, encoder):
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), str(folder), encoder)
    # Truncate the file to simulate corruption.
    part_file = next(folder.glob("*.s8b"))
    part_file.write_bytes(part_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(folder)).collect()


def test_handles_empty_input(spark, encoder, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path / "none"), encoder)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
