"""Score texts for toxicity with a sparse linear model over hashed word n-grams and skip-grams.

A few words can make a text of any length toxic, so features are presence-based and not normalized
by length. To keep noise from thousands of neutral features from adding up, each feature's value is
the lower confidence bound of the toxic rate among examples containing it, in excess of the base
rate. FTRL's L1 penalty drives most weights to zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from wattvault.llm.batches import limit_arrow_batch_size, list_sizes
from wattvault.llm.ftrl import Ftrl, logistic
from wattvault.llm.word_features import hash_features, known_feature_indices
from wattvault.sources.intermediate import MaterializeFn, workspace

# The z-score of the Wilson confidence interval.
_CONFIDENCE_Z_SCORE = 2.0
# Approximate number of candidate features broadcast and scored per pass over the examples.
_FEATURES_PER_PASS = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with non-zero ``weights`` indexed by feature hash, and a ``bias``."""

    weights: pd.Series
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic, without a shuffle.

        A text with no weighted features, including a null or empty one, is scored on bias alone.
        """
        limit_arrow_batch_size(docs.sparkSession)
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            feature_indices = known_feature_indices(texts, weights.value.index)
            row_ids = np.repeat(np.arange(len(texts)), list_sizes(feature_indices))
            terms = weights.value.to_numpy()[feature_indices.flatten().to_numpy()]
            return pa.array(logistic(bias + np.bincount(row_ids, terms, len(texts))))

        return docs.withColumn("score", predict_probability("text"))


def train_toxicity_model(
    labelled: DataFrame,
    learner: Ftrl = Ftrl(),
    *,
    min_examples: int = 2,
) -> ToxicityModel:
    """Train a model on rows of ``text`` with a 0/1 ``toxic`` label.

    Rows with a null or invalid label are skipped, and duplicates are removed. With no training
    examples, every text scores 0.5.

    Args:
        min_examples: Minimum number of toxic examples a feature must occur in to be included.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    examples = labelled.where(col("toxic").isin(0, 1)).select(
        "text", col("toxic").cast("int").alias("label")
    )
    with workspace(labelled.sparkSession, "toxicity") as persist:
        examples = persist(examples.distinct())
        base_rate = examples.agg((count_if(col("label") == 1) + 1) / (count("*") + 2))
        base_rate = base_rate.first()[0]
        batches = _candidate_feature_batches(examples, min_examples, persist)
        scores = pd.concat(
            _score_features(examples, batch, base_rate) for batch in batches
        ).sort_index()
        features, values = scores.index, scores.to_numpy()
        *weights, bias = learner.fit(
            persist(_encode_examples(examples, features)), values, persist
        )
    weights = pd.Series(np.array(weights) * values, features)
    return ToxicityModel(weights[weights != 0], float(bias))


def _candidate_feature_batches(
    examples: DataFrame, min_examples: int, persist: MaterializeFn
) -> Iterator[pd.Index]:
    """Yield the features in at least ``min_examples`` toxic examples, one batch per pass."""

    @arrow_udf("array<long>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return hash_features(texts)

    frequent = persist(
        examples.where(col("label") == 1)
        .select(
            explode_outer(array_distinct(extract_features("text"))).alias("feature")
        )
        .groupBy("feature")
        .agg(count("feature").alias("count"))
        .where(col("count") >= max(min_examples, 1))
        .select("feature")
    )
    n_batches = max(math.ceil(frequent.count() / _FEATURES_PER_PASS), 1)
    for batch_index in range(n_batches):
        batch = frequent.where(pmod(xxhash64("feature"), lit(n_batches)) == batch_index)
        yield pd.Index(batch.toArrow()["feature"].to_numpy())


def _encode_examples(examples: DataFrame, features: pd.Index) -> DataFrame:
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    @arrow_udf("array<int>")
    def to_feature_indices(texts: pa.Array) -> pa.Array:
        return known_feature_indices(texts, broadcast_features.value)

    key = xxhash64("text", "label").alias("key")
    return examples.select(key, "label", to_feature_indices("text").alias("features"))


def _score_features(
    examples: DataFrame, candidates: pd.Index, base_rate: float
) -> pd.Series:
    """Score candidates by how far the Wilson lower bound of their toxic rate exceeds ``base_rate``.

    Scores are scaled to at most 1, and only positive ones are returned.
    """
    n_toxic = F.sum("label")
    n_total = count("*")
    z = _CONFIDENCE_Z_SCORE
    margin = z * sqrt(n_toxic * (1 - n_toxic / n_total) + z**2 / 4)
    lower_bound = (n_toxic + z**2 / 2 - margin) / (n_total + z**2)
    scores = (
        _encode_examples(examples, candidates)
        .select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(((lower_bound - base_rate) / (1 - base_rate)).alias("value"))
        .where(col("value") > 0)
        .toArrow()
    )
    return pd.Series(
        scores["value"].to_numpy(), candidates[scores["feature"].to_numpy()]
    )
