import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_by_doc_id,
    documents,
    prose,
    read_table,
    with_clashing_columns,
)
from wattvault.llm.domains import DomainClassifier, train_classifier
from wattvault.llm.mixing import mix_to_targets, explode_copies
from wattvault.llm.queries import LANGUAGE_WEIGHTS, domain_mixture
from wattvault.runtime import create_small_dataframe

LABELLED_SCHEMA = {"text": "string", "domain": "string"}
LANGUAGES = ["de", "en", "fr"]


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    rows = [(prose(seed, 500, lang), lang) for seed in range(20) for lang in LANGUAGES]
    rows += [(None, "en"), ("stray", None), ("stray", "other")]
    return train_classifier(
        create_small_dataframe(spark, LABELLED_SCHEMA, rows), [*LANGUAGES, "unlabelled"]
    )


def make_mixed_language_docs(spark, n_docs: int = 300) -> DataFrame:
    """Build short mixed-language documents, so that few clearly belong to a single language."""
    word_counts = np.random.default_rng(0).integers([1, 3, 1], [5, 7, 4], (n_docs, 3))
    segments = (
        map(prose, [100 + i] * 3, counts, LANGUAGES)
        for i, counts in enumerate(word_counts)
    )
    return documents(spark, map(" ".join, segments))


def collect_mixture_arrays(
    mixed_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect each row's token count, posteriors and sampling rate into NumPy arrays."""
    rows = mixed_df.collect()
    posteriors = np.array(
        [[row.posteriors[lang] for lang in LANGUAGES] for row in rows]
    )
    token_counts, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    return token_counts, posteriors, rates


def test_soft_domain_assignments_meet_target_shares(spark, classifier):
    docs_df = make_mixed_language_docs(spark)
    weights = {"de": 2, "en": 1, "fr": 1}
    mixed_df = mix_to_targets(docs_df.union(docs_df.limit(50)), classifier, weights)
    token_counts, posteriors, rates = collect_mixture_arrays(mixed_df)

    assert np.median(posteriors.max(axis=1)) < 0.9 and np.allclose(
        posteriors.sum(axis=1), 1
    )
    assert rates.min() == 0 and len(rates) == 350
    shares = (rates * token_counts) @ posteriors / token_counts.sum()
    assert shares == pytest.approx([0.5, 0.25, 0.25], abs=1e-3)


def test_infeasible_targets_yield_least_squares_solution(spark, classifier):
    mixed_df = mix_to_targets(
        make_mixed_language_docs(spark, 30),
        classifier,
        {"fr": 1},
        total_tokens=150,
        max_rate=3,
        tolerance=1e-5,
    )
    token_counts, posteriors, rates = collect_mixture_arrays(mixed_df)
    residuals = (rates * token_counts) @ posteriors - [0, 0, 150]
    gradient = posteriors @ (residuals / (token_counts @ posteriors))

    assert abs(residuals).max() > 10 and (rates.min(), rates.max()) == (0, 3)
    assert np.clip(rates - gradient, 0, 3) == pytest.approx(rates, abs=1e-3)


def test_copy_counts_match_rates_regardless_of_partitioning(spark, classifier):
    texts = [
        prose(seed, 30, "de" if seed % 5 == 0 else "en") for seed in range(1000, 2000)
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    weights = {"de": 1, "en": 1}
    mixed_df = mix_to_targets(docs_df, classifier, weights)
    resampled_df = explode_copies(mixed_df)

    assert mixed_df.where(F.abs(col("copies") - col("rate")) >= 1).isEmpty()
    doc_counts = dict(resampled_df.groupBy(col("doc_id") % 5 == 0).count().collect())
    assert doc_counts == pytest.approx({True: 500, False: 500}, abs=40)
    repartitioned_df = mix_to_targets(docs_df.repartition(3), classifier, weights)
    assert collect_by_doc_id(repartitioned_df, "copies") == collect_by_doc_id(
        mixed_df, "copies"
    )
    assert_clashing_columns_kept(resampled_df)


def test_each_document_is_sampled_once_without_labels_or_tokens(spark, classifier):
    untrained = train_classifier(
        create_small_dataframe(spark, LABELLED_SCHEMA), LANGUAGES
    )
    for model, texts in [(untrained, [prose(1), None]), (classifier, ["", None])]:
        assert collect_by_doc_id(
            mix_to_targets(documents(spark, texts), model, {"en": 1}), "copies"
        ) == [1, 1]


def test_query_classifies_and_balances_languages(spark, sample_corpus):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_table(sample_corpus, "documents")
    }
    mixed_pdf = domain_mixture(spark, sample_corpus).toPandas()
    true_langs = mixed_pdf.doc_id.map(lang_by_doc_id)
    sampled_tokens = mixed_pdf.rate * mixed_pdf.n_tokens

    assert (mixed_pdf.domain == true_langs).mean() > 0.99
    shares = sampled_tokens.groupby(true_langs).sum() / mixed_pdf.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)


def test_query_returns_every_row_with_a_rate(spark, corpus):
    valid_df = domain_mixture(spark, corpus).where("rate >= 0 AND copies >= 0")
    rows = read_table(corpus, "documents")
    expected = [
        (row["doc_id"], len((row["text"] or "").encode().split())) for row in rows
    ]
    assert_same_rows(valid_df.select("doc_id", "n_tokens"), expected)
