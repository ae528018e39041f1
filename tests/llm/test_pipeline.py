"""Test the five-stage corpus pipeline end to end, and the queries on the test datasets."""

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from airloom.llm import queries
from airloom.llm.tables import TABLE_SCHEMAS, read_corpus_table
from airloom.sources.scratch import materialize
from airloom.sources.tables import table_path
from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns
from tests.support import assert_same_rows


def collect_stage_outputs(spark, docs_df, data_dir):
    outputs, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(docs_df.toArrow().to_pandas())
    return outputs


def test_every_stage_transforms_its_input(spark, network_dir, true_ids):
    source_df = read_corpus_table(spark, network_dir, "documents")
    edge_case_rows = [
        (doc_id and -doc_id, text, None, None, None)
        for doc_id, text in make_edge_case_rows()[1:]
    ]
    docs_df = source_df.union(source_df.where("doc_id < 20")).union(
        table(spark, edge_case_rows, TABLE_SCHEMAS["documents"])
    )
    filtered, deduplicated, trimmed, mixed, packed = collect_stage_outputs(
        spark, with_conflicting_columns(docs_df), network_dir
    )

    assert (
        docs_df.count()
        > len(filtered)
        > len(deduplicated)
        >= len(trimmed)
        > len(mixed)
        > 400
    )
    assert not filtered.text.str.contains("$$$", regex=False).any()
    assert deduplicated.text.is_unique and deduplicated.doc_id.is_unique
    shortened = trimmed[~trimmed.text.isin(deduplicated.text)]
    assert len(shortened) and (shortened.n_chars == shortened.text.str.len()).all()
    assert (mixed.lang == "en").mean() < (trimmed.lang == "en").mean() - 0.05
    token_counts = {row.doc_id: len(true_ids(row.text)) for row in mixed.itertuples()}
    assert packed.groupby("doc_id").length.sum().to_dict() == token_counts
    assert (
        packed.sequence_id.nunique()
        < 1.03 * packed.length.sum() / queries.MAX_SEQUENCE_TOKENS
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["none", "nulls"])
def test_every_stage_handles_empty_input_and_null_rows(spark, small_dir, rows):
    docs_df = table(spark, rows, TABLE_SCHEMAS["documents"])
    counts = [
        stage(spark, docs_df, small_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 1, 2, 2, 2] if rows else [0] * 5)


def test_archived_pages_match_reference_sql(spark, small_dir, tmp_path):
    source_df = read_corpus_table(spark, small_dir, "pages")
    pages_df = source_df.union(
        source_df.withColumn("page_id", source_df.page_id * -1 - 1).limit(20)
    )
    pages_df.write.parquet(table_path(str(tmp_path), "pages"))
    connection = duckdb.connect()
    connection.register(
        "pages", read_corpus_table(spark, str(tmp_path), "pages").toArrow()
    )
    expected = pa.table(connection.sql(queries.ARCHIVED_PAGES_SQL))
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_language_model_outperforms_baseline_on_held_out_documents(spark, network_dir):
    scores = (
        queries.language_model_scores(spark, network_dir).where("held_out").toPandas()
    )
    assert 150 < len(scores) < 250 and scores.score.sum() > scores.base_score.sum()
