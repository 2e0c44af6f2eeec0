"""A naive Bayes classifier over hashed words that estimates each text's domain probabilities."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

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
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from wattvault.llm.text import let, extract_words
from wattvault.runtime import materialize
from wattvault.sources.intermediate import intermediate

WORD_BUCKETS = 2**16
MAX_DOMAINS = 256
"""Together with ``WORD_BUCKETS``, bounds the broadcast model size (0.5 MB per domain)."""

# Weight of the pooled word distribution mixed into each domain's, to avoid zero probabilities.
_SMOOTHING_WEIGHT = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier.

    Attributes:
        priors: The fraction of labelled documents in each domain.
        evidence: Log-likelihoods (``log_shares``) per word ``bucket``, in the order of ``priors``.
    """

    priors: Mapping[str, float]
    evidence: DataFrame

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors`` per ``doc_id`` and ``text_hash``.

        Tokens are whitespace-delimited, and words are lowercased sequences of letters. Posteriors
        follow the order of ``priors`` and equal the priors when a text has no known words. Words
        are far from independent, so log-likelihoods are divided by the square root of the word
        count. This spreads a mixed-domain text's probability across several domains.
        """
        indices = range(len(self.priors))
        group_cols = ["doc_id", "text_hash", "n_tokens"]
        occurrences = docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            size(extract_words("text")).cast("long").alias("n_tokens"),
            _lowercase_words().alias("words"),
        ).select(*group_cols, posexplode_outer("words").alias("at", "word"))
        log_likelihoods = (
            occurrences.withColumn(
                "bucket", when(col("word").isNotNull(), _hash_bucket("word"))
            )
            .join(broadcast(self.evidence), "bucket", "left")
            .groupBy(group_cols)
            .agg(
                count_if(coalesce("at", lit(0)) == 0).alias("n_rows"),
                (F.max("at") + 1).alias("n_words"),
                array(*(F.sum(col("log_shares")[i]) for i in indices)).alias("sums"),
            )
        )
        damping = col("n_rows") * sqrt("n_words")
        scores = [
            math.log(prior) + coalesce(col("sums")[i] / damping, lit(0.0))
            for i, prior in enumerate(self.priors.values())
        ]
        posteriors = _softmax(array(*scores).cast("array<double>"))
        return log_likelihoods.withColumn("posteriors", posteriors).drop(
            "sums", "n_words"
        )


def train_classifier(
    labelled_docs: DataFrame, domains: Iterable[str]
) -> DomainClassifier:
    """Fit a classifier on the ``text`` of all rows whose ``domain`` is in ``domains``.

    Domains with no training words are omitted, so the fitted model may have no domains at all.
    """
    domains = sorted(domains)
    if len(domains) > MAX_DOMAINS:
        raise ValueError(
            f"{len(domains)} domains are more than the {MAX_DOMAINS} a model can hold"
        )
    counts = (
        labelled_docs.where(col("domain").isin(domains))
        .select("domain", posexplode(_lowercase_words()).alias("at", "word"))
        .groupBy("domain", _hash_bucket("word").alias("bucket"))
        .agg(count("*").alias("words"), count_if(col("at") == 0).alias("documents"))
    )
    with intermediate(counts, "word_counts") as counts:
        totals = sorted(counts.groupBy("domain").sum("words", "documents").collect())
        word_probs = [
            F.sum(when(col("domain") == domain, col("words")).otherwise(0)) / n_words
            for domain, n_words, _ in totals
        ]
        pooled_prob = _array_sum(col("shares")) / max(len(totals), 1)
        log_probs = transform(
            "shares",
            lambda p: log(
                (1 - _SMOOTHING_WEIGHT) * p + _SMOOTHING_WEIGHT * pooled_prob
            ),
        )
        log_likelihoods = (
            counts.groupBy("bucket")
            .agg(array(*word_probs).cast("array<double>").alias("shares"))
            .select("bucket", log_probs.alias("log_shares"))
        )
        total_docs = sum(n_docs for *_, n_docs in totals)
        priors = {domain: n_docs / total_docs for domain, _, n_docs in totals}
        return DomainClassifier(priors, materialize(log_likelihoods, "domain_evidence"))


def _lowercase_words() -> Column:
    return extract_words(lower("text"), r"\p{L}+")


def _hash_bucket(word_col: str) -> Column:
    return pmod(xxhash64(word_col), lit(WORD_BUCKETS))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _softmax(scores: Column) -> Column:
    def normalise(values: Column) -> Column:
        return let(
            _array_sum(values), lambda total: transform(values, lambda x: x / total)
        )

    exp_scores = let(
        array_max(scores),
        lambda max_score: transform(scores, lambda x: exp(x - max_score)),
    )
    return let(exp_scores, normalise)
