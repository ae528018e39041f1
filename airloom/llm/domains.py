"""Soft domain classification with naive Bayes over hashed word features, using only DataFrames."""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    posexplode,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from airloom.llm.expressions import let
from airloom.llm.tables import DOCUMENT_KEY, bounded_sample, select_keyed_texts
from airloom.llm.words import WHITE_SPACE
from airloom.sources.scratch import materialize, materialize_with_metrics

# Together, these limits cap the broadcast weights table at 32 MB.
NUM_FEATURES = 2**16
MAX_DOMAINS = 64

UNKNOWN_DOMAIN = "unknown"

# Interpolation weight of the cross-domain mean in each domain's word distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Sorted domains, their log priors, and log likelihoods (``weight_<i>``) per ``feature``."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Train on the documents referenced by at most ``max_examples`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``domain`` columns; rows with a null in either are ignored. If no
    rows remain, the classifier has the single domain ``unknown``.
    """
    valid_labels = labels.select(
        "doc_id", col("domain").cast("string").alias("domain")
    ).dropna()
    examples = materialize(
        bounded_sample(materialize(valid_labels.distinct()), max_examples)
    )
    domain_counts = dict(examples.groupBy("domain").count().collect()) or {
        UNKNOWN_DOMAIN: 1
    }
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(
            f"{len(domain_counts)} domains are labelled, and at most {MAX_DOMAINS} may be"
        )
    domains = sorted(domain_counts)

    features = _extract_features(
        select_keyed_texts(documents).join(broadcast(examples), "doc_id"), "domain"
    )
    weight_cols = [f"weight_{i}" for i in range(len(domains))]
    count_exprs = (
        count_if(col("domain") == d).alias(c) for d, c in zip(domains, weight_cols)
    )
    counts, totals = materialize_with_metrics(
        features.filter(isnotnull("feature")).groupBy("feature").agg(*count_exprs),
        **{name: F.sum(name) for name in weight_cols},
    )
    frequencies = [col(name) / (totals[name] or 1) for name in weight_cols]
    counts = counts.withColumn(
        "common", _SMOOTHING * sum(frequencies) / len(frequencies)
    )
    weights = (
        F.log((1 - _SMOOTHING) * frequency + col("common")) for frequency in frequencies
    )
    return DomainClassifier(
        domains,
        [
            log(domain_counts[domain] / sum(domain_counts.values()))
            for domain in domains
        ],
        counts.select("feature", *weights).toDF("feature", *weight_cols),
    )


def predict_domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return the ``rows`` count, ``n_tokens`` (words) and ``posteriors`` per ``DOCUMENT_KEY``.

    Naive Bayes assumes words are independent, which makes it overconfident on long texts. To
    compensate, each domain's log likelihood is divided by the square root of the text length.
    Texts with no known words fall back to the priors.
    """
    weight_cols = classifier.weights.columns[1:]
    features = _extract_features(select_keyed_texts(documents), *DOCUMENT_KEY)
    totals = (
        features.join(broadcast(classifier.weights), "feature", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_if(col("place") == 0).alias("rows"),
            count("feature").alias("words"),
            *(coalesce(F.sum(name), lit(0.0)).alias(name) for name in weight_cols),
        )
        .withColumn("n_tokens", expr("words div rows"))
    )
    scale = col("rows") * sqrt(greatest("n_tokens", lit(1)))
    logits = (
        prior + col(name) / scale
        for name, prior in zip(weight_cols, classifier.log_priors)
    )
    return totals.select(
        *DOCUMENT_KEY, "rows", "n_tokens", _softmax(array(*logits)).alias("posteriors")
    )


def _extract_features(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode texts into one row per word, with the word's hash bucket as ``feature``.

    Every text produces a row at ``place`` 0. ``feature`` is null for empty tokens.
    """
    words = texts.select(
        *passthrough_cols, posexplode(split("text", f"[{WHITE_SPACE}]+"))
    )
    feature = when(col("col") != "", xxhash64("col").bitwiseAND(NUM_FEATURES - 1))
    return words.select(
        *passthrough_cols, col("pos").alias("place"), feature.alias("feature")
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return transform(values, lambda value: exp(value - array_max(values)))

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return transform(values, lambda value: value / total)

    return let(let(logits, shifted_exp), normalize)
