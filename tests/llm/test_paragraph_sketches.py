"""Test differences decoded from paragraph sketches against exact set differences."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from airloom.llm.paragraph_sketches import (
    WIDTH,
    compare_versions,
    fingerprint_documents,
    parse_fingerprint,
    decode_sketch_difference,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    uses_python_workers,
    table,
    with_conflicting_columns,
)


def digests_of(text):
    paragraphs = re.findall(r"[^\x20\x09-\x0D][^\r\n]{0,255}", text or "")
    return {
        xxhash.xxh64_intdigest(paragraph.encode(), 42) >> 4 for paragraph in paragraphs
    }


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def test_differences_are_exact_at_any_size(spark):
    pairs = [
        (make_paragraphs(0, 300), make_paragraphs(shift, 300 + 2 * shift))
        for shift in (*range(12), 60, 900)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (None, None),
        ("a\nb", " b\r\n\na\na"),
        pairs[1],
    ]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    versions_df = with_conflicting_columns(
        table(spark, rows, "at int, old string, version_1 string")
    )
    compared_df = compare_versions(versions_df, "old", ["version_1"])
    assert compared_df.columns == versions_df.columns and not uses_python_workers(
        compared_df
    )

    actual = sorted(compared_df.collect())
    for row, pair in zip(actual, pairs, strict=True):
        (old, new), diff = map(digests_of, pair), row.version_1
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old == diff.fingerprint) == (old == new) and row.row == "extra"
    assert (
        actual[1].version_1.width == WIDTH and actual[13].version_1.width > 64 * WIDTH
    )


def test_decodes_small_differences_from_stored_fingerprints(spark):
    texts = [
        make_paragraphs(0, 5000),
        make_paragraphs(1, 5002),
        make_paragraphs(100, 5000),
    ]
    fingerprints = dict(
        fingerprint_documents(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert len(fingerprints[0]) < 1000
    rows = [(doc_id, fingerprints[0], fingerprints[doc_id]) for doc_id in (1, 2)]
    pairs_df = table(spark, rows, "at int, a string, b string")
    difference = decode_sketch_difference(
        parse_fingerprint(col("a")), parse_fingerprint(col("b"))
    )
    actual = dict(pairs_df.select("at", difference).collect())
    removed = digests_of(make_paragraphs(0, 1))
    added = digests_of(make_paragraphs(5000, 5002))
    assert actual[1] == (sorted(removed), sorted(added), True)
    assert not actual[2].solved


def test_fingerprints_every_row(spark):
    actual = fingerprint_documents(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    distinct_digest_sets = {
        frozenset(digests_of(text)) for _, text in make_edge_case_rows()
    }
    assert len(actual) == len(make_edge_case_rows())
    assert len({row.fingerprint for row in actual}) == len(distinct_digest_sets)
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        fingerprint_documents(make_documents_df(spark, []), width=12)
