"""Test word splitting, varints, batch slicing and tokenization against reference definitions."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airloom.llm.arrays import decode_varints, encode_varints
from airloom.llm.tables import bounded_sample
from airloom.llm.tasks import slice_text_batches
from airloom.llm.tokenizing import DocumentEncoder, vocabulary_path
from airloom.llm.words import Words
from tests.llm.corpus import make_random_text, split_words

TEXT_FRAGMENTS = [
    *"aZsé×語1.,'< \n\t\r\u00a0\u2003\u0085\x1c😀",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@given(TEXTS_STRATEGY, st.booleans())
@settings(deadline=None)
def test_word_splitting_matches_regex(texts, lower):
    words = Words(pa.array(["skipped", *texts])[1:], lower)
    ids, vocabulary = words.numbered()
    decoded_words = [word.decode() for word in vocabulary.take(ids).to_pylist()]
    expected = [split_words(text, lower) for text in texts]
    assert [
        decoded_words[start:stop] for start, stop in pairwise(words.bounds)
    ] == expected
    phrases = words.phrases(
        words.bounds[:-1][words.counts > 0], words.bounds[1:][words.counts > 0]
    )
    assert list(phrases) == [
        " ".join(doc_words).encode() for doc_words in expected if doc_words
    ]


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(numbers):
    assert (
        decode_varints(encode_varints(np.array(numbers, np.int64))[0]).tolist()
        == numbers
    )


@given(st.lists(st.integers(0, 50)))
@settings(deadline=None)
def test_batch_slices_preserve_rows_and_have_bounded_size(lengths):
    texts = ["x" * length for length in lengths]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [chunk["text"].to_pylist() for chunk in slice_text_batches([batch], 40)]
    assert sum(slices, []) == texts
    assert all(chunk and len("".join(chunk[:-1])) <= 40 for chunk in slices)


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=500)
def test_token_ids_match_reference_tokenizer(encoder, true_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(true_ids, texts)
    )


def test_token_ids_are_correct_after_fragment_cache_eviction(
    monkeypatch, encoder, true_ids
):
    monkeypatch.setattr("airloom.llm.tokenizing._REMEMBERED_FRAGMENTS", 100)
    for text in (make_random_text(seed % 4, 80) for seed in range(12)):
        assert encoder.encode(pa.array([text]))[0].tolist() == true_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = vocabulary_path("word_bpe_49k.json")
    text = "It's  MIXED case, here."
    ids, offsets = DocumentEncoder(spark, path, 7).encode(pa.array([text, ""]))
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*expected, 7, 7] and offsets.tolist() == [
        0,
        len(ids) - 1,
        len(ids),
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n_partitions), 40).collect()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
