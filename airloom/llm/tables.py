"""Corpus table schemas and helpers for joining per-document results back to the full rows.

Operators work on narrow rows keyed by ``DOCUMENT_KEY``: the document id, which may be null or
duplicated, and a hash of the text. Rows with the same key get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from airloom.llm.expressions import deterministic_uniform
from airloom.operators.joins import Lookup
from airloom.sources.tables import count_rows, require_columns, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``text`` and ``extra_cols``, replacing null text with ``""``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return require_columns(documents, ["doc_id", "text"], "the documents").select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto the documents, nesting each original row in the struct ``row``.

    ``results`` must have at most one row per ``DOCUMENT_KEY``. Nesting prevents name collisions
    between the document columns and the result columns.
    """
    keyed_documents = select_keyed_texts(documents, struct("*").alias("row")).drop(
        "text"
    )
    return Lookup(results, DOCUMENT_KEY, null_safe=True).attach(keyed_documents)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest hashes, in hash order, for any partitioning.

    Rows are pre-filtered so the final task sees about twice ``limit`` rows at any input size.
    """
    sample_key = deterministic_uniform(*df.columns)
    fraction = (2 * limit + 100) / max(count_rows(df), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit)
