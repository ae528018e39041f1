"""Queries that run each corpus operator on a data directory with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    substring_index,
)

from airloom.llm import (
    language_model,
    packing,
    quality,
    simhash,
    token_files,
    warc,
    word_pieces,
)
from airloom.llm.domains import fit_domain_classifier
from airloom.llm.mixing import Mixture, fit_mixture
from airloom.llm.sentence_spans import remove_repeated_spans
from airloom.llm.tables import read_corpus_table
from airloom.llm.tokenizing import DocumentEncoder, vocabulary_path
from airloom.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
MAX_SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# DuckDB SQL equivalent of archived_pages.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM compared
"""


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = packing.split_into_pieces(
        documents, _create_encoder(documents.sparkSession), MAX_SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, MAX_SEQUENCE_TOKENS)


def fit_language_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a mixture that upweights low-resource languages without repeating documents.

    The language classifier is trained on documents labelled as high quality.
    """
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    domain_labels = documents.select("doc_id", col("lang").alias("domain"))
    classifier = fit_domain_classifier(
        documents, domain_labels.join(high_quality_ids, "doc_id", "semi")
    )
    return fit_mixture(documents, classifier)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best-fit bin packing."""
    return pack_documents(_read_documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Simple-8b token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_dir, _create_encoder(spark)
    )
    tokens = token_files.read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC, storing duplicates as revisits of their first occurrence."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    digest = coalesce(sha2("payload", 256), substring_index("stated_digest", ":", -1))
    return warc.read_warc(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    labels = read_corpus_table(spark, data_dir, "labels")
    results = quality.evaluate_quality(_read_documents(spark, data_dir), labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score", "threshold"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removed spans and bytes."""
    deduplicated = remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_bytes = expr(
        "aggregate(removed_spans, 0L, (total, cut) -> total + cut.end - cut.start)"
    )
    return deduplicated.withColumn("removed_bytes", removed_bytes)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = word_pieces.read_vocabulary(vocabulary_path(WORD_PIECE_FILE))
    return word_pieces.count_word_pieces(_read_documents(spark, data_dir), vocabulary)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and sampled copy count.

    Also includes its most likely language and that language's target token count.
    """
    documents = _read_documents(spark, data_dir)
    mixture = fit_language_mixture(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    domains = lit(list(mixture.targets))
    targets = lit(list(mixture.targets.values()))
    top_domain_idx = (
        array_position("posteriors", array_max("posteriors")).cast("int") - 1
    )
    return mixture.plan.select(
        "doc_id",
        "n_tokens",
        domains[top_domain_idx].alias("domain"),
        targets[top_domain_idx].alias("domain_target_tokens"),
        "posteriors",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a bigram model trained on 80% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(_read_documents(spark, data_dir), is_held_out)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = _read_documents(spark, data_dir)
    groups = simhash.group_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id", "group_size")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _create_encoder(spark: SparkSession) -> DocumentEncoder:
    return DocumentEncoder(spark, vocabulary_path(TOKENIZER_FILE), END_ID)
