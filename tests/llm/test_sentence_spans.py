"""Tests for repeated span removal against a brute-force reference that compares sentence text."""

import random
import re
from collections import Counter

import pytest

from airloom.llm.sentence_spans import SpanRule, remove_repeated_spans
from airloom.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    split_words,
)


def find_minimal_sentence_ranges(tokens, rule):
    """Return the shortest sentence ranges that satisfy the rule, indexing (word, separator) pairs."""
    sentence_ends = (
        i
        for i, (word, separator) in enumerate(tokens, 1)
        if "\n" in separator or re.search(r"""[.!?]["')\]]?\Z""", word)
    )
    bounds = sorted({0, *sentence_ends, len(tokens)})

    def satisfies_rule(span):
        n_words = bounds[span[1]] - bounds[span[0]]
        n_sentences = span[1] - span[0]
        return n_words >= rule.long_words or (
            n_sentences >= rule.sentences and n_words >= rule.min_words
        )

    ranges = set()
    for i in range(len(bounds) - 1):
        ranges.add(
            next(
                filter(satisfies_rule, ((i, j) for j in range(i + 1, len(bounds)))),
                None,
            )
        )
        ranges.add(
            next(filter(satisfies_rule, ((j, i + 1) for j in range(i, -1, -1))), None)
        )
    return {(bounds[start], bounds[stop]) for start, stop in ranges - {None}}


def find_sentence_spans(tokens, rule):
    spans = find_minimal_sentence_ranges(tokens, rule)
    window_size = rule.passage_words
    min_stop_by_start = dict(sorted(spans, reverse=True))
    for start, stop in enumerate(range(window_size, len(tokens) + 1)):
        if all(
            min_stop_by_start.get(span_start, stop) >= stop
            for span_start in range(start + 1, stop)
        ):
            candidates = range(start, stop - rule.long_words + 1)
            span_start = max(candidates, key=lambda i: len(tokens[i][0].encode()))
            spans.add((span_start, span_start + rule.long_words))
    return sorted(spans)


def deduplicate_spans_brute_force(rows, rule):
    first_doc_by_span, cleaned = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        tokens = re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text or "")
        leading_whitespace = (text or "").removesuffix("".join(map("".join, tokens)))
        seen_spans, removed = set(), set()
        for start, stop in find_sentence_spans(tokens, rule):
            span = tuple(word for word, _ in tokens[start:stop])
            if (
                first_doc_by_span.setdefault(span, doc_id) != doc_id
                or span in seen_spans
            ):
                removed.update(range(start, stop))
            seen_spans.add(span)
        remaining = (
            word + separator
            for i, (word, separator) in enumerate(tokens)
            if i not in removed
        )
        cleaned[doc_id, text and leading_whitespace + "".join(remaining)] += 1
    return cleaned


@pytest.mark.parametrize(
    "rule, broadcast", [(SpanRule(), 10**8), (SpanRule(2, 4, 9, 15), -1)]
)
def test_matches_brute_force(spark, configure, rule, broadcast):
    configure({BROADCAST_SETTING: str(broadcast)})
    rng = random.Random(1)
    snippets = [
        make_random_text(i, rng.randint(1, 25), "aéßo語") for i in range(25)
    ] + ['"Oh!"', "no end"]
    separators = [" ", "\n", "  ", " \r\n"]
    texts = (
        "".join(rng.choice(separators) + s for s in rng.choices(snippets, k=9))
        for _ in range(150)
    )
    rows = [
        *make_edge_case_rows(),
        *((rng.choice([None, *range(90)]), text) for text in texts),
    ]
    rows += rows[-3:]
    cleaned = remove_repeated_spans(make_documents_df(spark, rows), rule).collect()
    assert Counter(
        (row.doc_id, row.text) for row in cleaned
    ) == deduplicate_spans_brute_force(rows, rule)
    assert {row[name] for row in cleaned for name in CONFLICTING_COLUMNS} == {"extra"}
    assert sum(bool(row.removed_spans) for row in cleaned) > 50


def test_frequent_passage_is_kept_only_in_first_document(spark, configure):
    configure({BROADCAST_SETTING: "-1"})
    passage = make_random_text(0, 60) + " "
    rows = [(i, f"Head {i}. {passage}Tail {i}.") for i in range(3000)]
    first, *rest = (
        remove_repeated_spans(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.removed_spans) == (rows[0][1], [])
    assert [row.text for row in rest] == [
        f"Head {i}. Tail {i}." for i in range(1, 3000)
    ]
    assert rest[0].removed_spans == [(8, 8 + len(passage))]


def test_detects_fifty_word_duplicates_at_any_offset(spark):
    sources = [
        split_words(make_random_text(1, 6000)),
        split_words(make_random_text(2, 6000).replace(".", "")),
    ]
    passages = [
        " ".join(words[i : i + 50]) for words in sources for i in range(3, 5900, 53)
    ]
    originals = [(i - 2, " ".join(words)) for i, words in enumerate(sources)]
    excerpt_rows = [
        (i, f"Before {i} {passage} {i} after.") for i, passage in enumerate(passages)
    ]
    cleaned = (
        remove_repeated_spans(make_documents_df(spark, originals + excerpt_rows))
        .sort("doc_id")
        .collect()
    )
    assert [row[:2] for row in cleaned[:2]] == originals
    for i, row in enumerate(cleaned[2:]):
        remaining = re.fullmatch(rf"Before {i} (.*){i} after\.", row.text)[1]
        assert len(split_words(remaining)) <= 50 - SpanRule().min_words


def test_handles_empty_input_and_null_text(spark):
    for rows in ([], [(1, None)]):
        assert [
            row[:2]
            for row in remove_repeated_spans(make_documents_df(spark, rows)).collect()
        ] == rows
