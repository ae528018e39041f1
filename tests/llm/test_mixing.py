"""Test domain posteriors on held-out documents, and sampling rates against token targets."""

from collections import Counter

import numpy as np
import pytest

from airloom.llm.domains import predict_domain_posteriors, fit_domain_classifier
from airloom.llm.mixing import fit_mixture
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    uses_python_workers,
    table,
    split_words,
)

DOMAIN_ALPHABETS = {"news": "ab", "code": "xy", "talk": "pq"}
DOMAINS = ["news"] * 600 + ["code"] * 200 + ["talk"] * 100
SINGLE_DOMAIN_ROWS = [
    (100 + i, make_random_text(i, 20 + i % 90, DOMAIN_ALPHABETS[domain]))
    for i, domain in enumerate(DOMAINS)
]
MIXED_DOMAIN_ROWS = [
    (2000 + i, f"{make_random_text(i, 3, 'ab')} {make_random_text(i, 3, 'xy')} z z z")
    for i in range(300)
]
ROWS = [
    *SINGLE_DOMAIN_ROWS,
    *MIXED_DOMAIN_ROWS,
    *(row for row in make_edge_case_rows() if len(row[1] or "") < 40_000),
]


def make_domain_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, domain string")


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        (row[0], domain) for row, domain in zip(SINGLE_DOMAIN_ROWS[::2], DOMAINS[::2])
    ]
    labels += [labels[0], (None, "news"), (101, None)]
    return fit_domain_classifier(
        make_documents_df(spark, ROWS),
        make_domain_labels_df(spark, labels),
        max_examples=300,
    )


def totals(plan, column):
    return (plan.rows * plan.n_tokens * plan[column]).to_numpy() @ np.stack(
        plan.posteriors
    )


def test_classifies_held_out_documents_and_is_uncertain_on_mixed_domains(
    spark, classifier
):
    posteriors_df = predict_domain_posteriors(
        make_documents_df(spark, ROWS), classifier
    )
    assert not uses_python_workers(posteriors_df)
    posteriors = {row.doc_id: row.posteriors for row in posteriors_df.collect()}
    predictions = [
        classifier.domains[np.argmax(posteriors[doc_id])]
        for doc_id, _ in SINGLE_DOMAIN_ROWS[1::2]
    ]
    assert predictions == DOMAINS[1::2]
    assert np.allclose(np.sum(list(posteriors.values()), axis=1), 1)
    assert np.median([max(posteriors[doc_id]) for doc_id, _ in MIXED_DOMAIN_ROWS]) < 0.9
    assert np.allclose(posteriors[0], np.exp(classifier.log_priors))


def test_expected_and_sampled_token_totals_match_targets(spark, classifier):
    docs_df = make_documents_df(spark, ROWS)
    weights = {"news": 2, "code": 1, "talk": 1}
    mixture = fit_mixture(docs_df, classifier, weights, budget=60_000, max_rate=4)
    plan = mixture.plan.toPandas()
    assert (plan.rows * plan.n_tokens).sum() == sum(
        len(split_words(text)) for _, text in ROWS
    )
    assert np.allclose(totals(plan, "rate"), [15_000, 30_000, 15_000], atol=6)
    assert np.allclose(totals(plan, "copies"), [15_000, 30_000, 15_000], rtol=0.1)
    assert plan.rate.between(0, 4).all() and (abs(plan.copies - plan.rate) < 1).all()

    mixed_df = mixture.apply(docs_df)
    assert mixed_df.columns == docs_df.columns and not uses_python_workers(mixed_df)
    expected_counts = (plan.rows * plan.copies).groupby(plan.doc_id).sum()
    assert Counter(mixed_df.select("doc_id").dropna().toPandas().doc_id) == +Counter(
        dict(expected_counts)
    )


def test_infeasible_targets_use_least_squares_rates(spark, classifier):
    docs_df = make_documents_df(spark, ROWS)
    mixture = fit_mixture(docs_df, classifier, {"code": 1}, budget=30_000, max_rate=2)
    plan = mixture.plan.toPandas()
    residuals = (totals(plan, "rate") - [30_000, 0, 0]) / list(
        mixture.available.values()
    )
    gradient = np.stack(plan.posteriors) @ residuals
    has_tokens = plan.n_tokens > 0
    assert (plan.rate[has_tokens & (gradient > 0.01)] == 0).all()
    assert (plan.rate[has_tokens & (gradient < -0.01)] == 2).all()
    assert plan.rate.min() == 0 and plan.rate.max() == 2
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_mixture(docs_df, classifier, {"code": 1}, budget=30_000, max_steps=2)


def test_default_mixture_upweights_small_domains_without_oversampling(
    spark, classifier
):
    mixture = fit_mixture(make_documents_df(spark, ROWS), classifier)
    retention = {
        domain: mixture.expected[domain] / mixture.available[domain]
        for domain in DOMAIN_ALPHABETS
    }
    assert (
        retention["news"]
        < retention["code"]
        < retention["talk"]
        == pytest.approx(0.95, abs=0.01)
    )
    assert mixture.plan.where("copies > 1").isEmpty()


def test_rejects_unknown_domain(spark, classifier):
    with pytest.raises(ValueError):
        fit_mixture(make_documents_df(spark, ROWS), classifier, {"poems": 1})


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], make_edge_case_rows()], ids=["none", "null", "odd"]
)
def test_falls_back_to_single_domain_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    mixture = fit_mixture(
        docs_df, fit_domain_classifier(docs_df, make_domain_labels_df(spark, []))
    )
    assert mixture.available == {
        "unknown": sum(len(split_words(text)) for _, text in rows)
    }
    assert sum(row.rows for row in mixture.plan.collect()) == len(rows)
    assert mixture.apply(docs_df).count() <= len(rows)
