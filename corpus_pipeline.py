"""A five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
including extra ones, and empty input produces empty output. See the operators' docstrings for the
handling of nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from airloom.llm import queries
from airloom.llm.quality import filter_by_quality
from airloom.llm.sentence_spans import remove_repeated_spans
from airloom.llm.simhash import drop_near_duplicates
from airloom.llm.tables import read_corpus_table
from airloom.llm.words import WHITE_SPACE
from airloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or anomalous."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars``, and drop documents left blank."""
    cleaned = remove_repeated_spans(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("removed_spans") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    remaining = cleaned.filter(is_unchanged | col("text").rlike(f"[^{WHITE_SPACE}]"))
    return remaining.select(updated_row.alias("row")).select("row.*")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents at per-language rates to match the target mixture weights."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return queries.fit_language_mixture(docs, labels).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of 1,024 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_languages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
