"""Resample a corpus to target domain weights using soft domain assignments.

Document i has t_i tokens, belongs to domain d with probability p_id and is sampled r_i times on
average, so the expected token count of d is sum(r_i * t_i * p_id). The sampling rates r_i >= 0
minimise the squared errors against the targets, each divided by its domain's available tokens. They
are fitted by projected gradient descent with momentum (Beck and Teboulle, 2009), starting from
uniform rates so that they stay as uniform as possible. With this weighting and each document's
gradient normalised per token, a step size of one never overshoots.

The rates are stored in a table. Each iteration scans it once and collects one total per domain.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wattvault.functions.columns import unused_column_name
from wattvault.llm.domains import DomainClassifier
from wattvault.llm.frames import left_join_results
from wattvault.runtime import materialize
from wattvault.sources.intermediate import MaterializeFn, workspace

_STEPS_PER_TABLE = 8
_MAX_STEPS = 1000
_SAMPLING_RESOLUTION = 2**40


def mix_to_targets(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` by domain, the fitted sampling ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of ``seed``, ``doc_id`` and ``text``,
    so its expected value is the rate. Duplicate rows each count towards the totals and get the same
    result; ``doc_id`` may be null. A text without words adds no tokens but still gets a rate from
    its posteriors. Infeasible targets are approximated as closely as possible.

    Args:
        weights: Relative target weight of each domain. Domains unknown to the classifier are
            ignored. If no weighted domain remains, all documents get the same rate.
        total_tokens: Token budget of the mixture. Defaults to the corpus size.
        max_rate: Maximum expected number of copies of a document.
        tolerance: Accepted error for each target, as a fraction of the token budget.
    """
    if min([*weights.values(), total_tokens or 0, max_rate]) < 0:
        raise ValueError("weights, total_tokens and max_rate must not be negative")
    domains = list(classifier.priors)
    with workspace(docs.sparkSession, "mixing") as materialize_fn:
        classified_docs = materialize_fn(classifier.classify(docs))
        target_weights = [weights.get(domain, 0.0) for domain in domains]
        rates = _fit_rates(
            classified_docs,
            target_weights,
            total_tokens,
            max_rate,
            tolerance,
            materialize_fn,
        )
        uniform_sample = (
            pmod(xxhash64(lit(seed), "doc_id", "text_hash"), _SAMPLING_RESOLUTION)
            / _SAMPLING_RESOLUTION
        )
        posteriors_by_domain = map_from_arrays(
            lit(domains).cast("array<string>"), "posteriors"
        )
        results = rates.select(
            struct("doc_id", "text_hash").alias("document"),
            "n_tokens",
            posteriors_by_domain.alias("posteriors"),
            "rate",
            floor(col("rate") + uniform_sample).alias("copies"),
        )
        results = materialize(results, "rates")
    return left_join_results(
        docs, struct("doc_id", xxhash64("text").alias("text_hash")), results
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row from ``mix_to_targets`` ``copies`` times."""
    copy_col = unused_column_name("copy", docs)
    sampled_docs = docs.where(col("copies") > 0)
    return sampled_docs.withColumn(copy_col, explode(sequence(lit(1), "copies"))).drop(
        copy_col
    )


def _fit_rates(
    classified_docs: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None,
    max_rate: float,
    tolerance: float,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Add the fitted sampling ``rate`` to the classifier output."""
    posteriors = [col("posteriors")[index] for index in range(len(weights))]
    corpus_tokens, *domain_tokens = _token_sums(
        classified_docs, [lit(1.0), *posteriors]
    )
    budget = corpus_tokens if total_tokens is None else total_tokens
    uniform_rate = min(budget / corpus_tokens if corpus_tokens else 1.0, max_rate)
    state = classified_docs.withColumns(
        {"rate": lit(float(uniform_rate)), "earlier": lit(float(uniform_rate))}
    )
    if not (corpus_tokens and budget and sum(weights)):
        return state
    targets = [budget * weight / sum(weights) for weight in weights]

    def compute_scaled_errors(expected: Sequence[float]) -> list[float]:
        errors = (target - total for target, total in zip(targets, expected))
        return [
            error / max(tokens, 1.0) for error, tokens in zip(errors, domain_tokens)
        ]

    def compute_loss(expected: Sequence[float]) -> float:
        return sum(
            error**2 * max(tokens, 1.0)
            for error, tokens in zip(compute_scaled_errors(expected), domain_tokens)
        )

    totals = prev_totals = [uniform_rate * tokens for tokens in domain_tokens]
    steps_since_restart = 0
    for step in range(1, _MAX_STEPS + 1):
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = col("rate") + momentum * (col("rate") - col("earlier"))
        expected = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        descent = sum(
            posterior * error
            for posterior, error in zip(posteriors, compute_scaled_errors(expected))
        )
        rate = least(greatest(lookahead + descent, lit(0.0)), lit(float(max_rate)))
        update = {
            "rate": rate,
            "earlier": col("rate"),
            "moved": F.abs(rate - lookahead),
        }
        state = state.withColumns(update)
        if step % _STEPS_PER_TABLE == 0:
            state = materialize_fn(state)
        prev_totals = totals
        step_norm, *totals = _token_sums(
            state, [col("moved"), *(col("rate") * p for p in posteriors)]
        )
        max_error = max(abs(target - total) for target, total in zip(targets, totals))
        if max_error <= tolerance * budget or step_norm <= tolerance * max_error:
            return state
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(totals) < compute_loss(prev_totals)
            else 0
        )
    raise RuntimeError(
        f"the rates have not settled after {_MAX_STEPS} steps; raise the tolerance"
    )


def _token_sums(classified_docs: DataFrame, values: Sequence[Column]) -> list[float]:
    """Return the token-weighted sum of each expression in ``values``."""
    tokens = col("n_rows") * col("n_tokens")
    sums = classified_docs.agg(
        array(*(F.sum(tokens * value) for value in values))
    ).first()[0]
    return [total or 0.0 for total in sums]
