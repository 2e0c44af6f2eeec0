import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_by_doc_id,
    documents,
    prose,
    read_table,
    with_clashing_columns,
)
from wattvault.llm.quality import fit_prior, apply_quality_rules, with_text_statistics
from wattvault.llm.queries import quality_verdicts
from wattvault.llm.sql import load_statement
from wattvault.runtime import create_small_dataframe

HOST_SCHEMA = {"host": "int", "failures": "long", "documents": "long"}


def words_in_repeats(text: str) -> int:
    words = text.split()
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len({start + offset for start in repeat_starts for offset in range(8)})


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        quality_verdicts(spark, corpus), load_statement("quality_verdicts"), corpus
    )


def test_overlapping_repeats_are_counted_once(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(["a", "aa"], k=i % 70)) for i in range(280)]
    repeat_counts = collect_by_doc_id(
        with_text_statistics(documents(spark, texts)), "n_repeat_words"
    )
    assert repeat_counts == list(map(words_in_repeats, texts))


def test_verdicts_match_quality_labels(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(sample_corpus, "labels")
    }
    rows = quality_verdicts(spark, sample_corpus).where("NOT base_failed").collect()
    assert all(row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels)


def test_host_is_rejected_only_with_strong_evidence(spark):
    counts_by_host = {
        "spam": (60, 10),
        "unlucky": (2, 1),
        "giant": (30, 900),
        None: (40, 1),
    }
    counts_by_host |= {f"site{i}": (i % 3, 20) for i in range(30)}
    rows = [
        (host, text)
        for host, (n_failing, n_clean) in counts_by_host.items()
        for text in ["too short"] * n_failing + [prose(1)] * n_clean
    ]
    docs_df = with_clashing_columns(
        create_small_dataframe(spark, {"site": "string", "text": "string"}, rows)
    )
    stats_df = with_text_statistics(
        docs_df.selectExpr("*", "1 AS N_WORDS", "2 AS kept")
    )
    verdicts_df = apply_quality_rules(stats_df, "site")

    kept_counts_df = verdicts_df.where("kept").groupBy("site").count()
    expected = [
        (host, n_clean)
        for host, (_, n_clean) in counts_by_host.items()
        if host != "spam"
    ]
    assert_same_rows(kept_counts_df, expected)
    assert_clashing_columns_kept(verdicts_df)


def test_host_with_average_failure_rate_keeps_clean_documents(spark):
    docs_df = documents(spark, [*["too short"] * 96, *map(prose, range(4))])
    verdicts_df = apply_quality_rules(with_text_statistics(docs_df), col("doc_id") % 2)
    assert collect_by_doc_id(verdicts_df, "kept") == [False] * 96 + [True] * 4


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    prior = fit_prior(
        create_small_dataframe(
            spark, HOST_SCHEMA, zip(range(len(doc_counts)), failures, doc_counts)
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(1, 3, 3)], [(1, 0, 1), (2, 1, 1)], [(1, 0, 5), (2, 5, 5)]]
)
def test_fit_prior_handles_empty_and_degenerate_input(spark, hosts):
    prior = fit_prior(create_small_dataframe(spark, HOST_SCHEMA, hosts))
    assert 0 <= prior.mean <= 1 and prior.strength >= 2
