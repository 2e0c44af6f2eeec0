"""Logistic regression with FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013).

FTRL is sequential, so training is parallelised by sharding the examples. In each epoch, all shards
start from the same state and their updates are averaged (McDonald et al., 2010). A hash determines
shard assignment and example order, so the model is unaffected by partitioning or task retries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct

from wattvault.llm.batches import to_numpy_arrays
from wattvault.sources.intermediate import MaterializeFn


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-proximal optimiser and its hyperparameters.

    Attributes:
        alpha: Scales the per-coordinate learning rate ``alpha / (beta + sqrt(n))``, where ``n`` is
            the sum of squared gradients. Rare features keep learning after common ones converge.
        beta: Smoothing term that keeps the initial learning rate finite.
        l1: L1 penalty. A weight is exactly zero while its accumulated gradient ``z`` satisfies
            ``abs(z) <= l1``.
        l2: L2 penalty, which shrinks the non-zero weights.
        epochs: Number of passes over the examples.
        shard_examples: Approximate number of training examples per shard.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 4
    shard_examples: int = 4096

    def fit(
        self, examples: DataFrame, values: np.ndarray, materialize: MaterializeFn
    ) -> np.ndarray:
        """Train the model and return one weight per feature, followed by the bias.

        Args:
            examples: A materialized DataFrame with active feature indices in ``features``, a
                ``label`` of 0 or 1, and a hash in ``key``.
            values: The value of each feature when it is active.
            materialize: Materializes the shards so that the examples are shuffled only once.
        """
        values = np.append(values, 1.0)
        state = np.zeros((2, len(values)))
        n_shards = max(math.ceil(examples.count() / self.shard_examples), 1)
        sorted_examples = sort_array(collect_list(struct("key", "label", "features")))
        by_shard = examples.groupBy(pmod("key", lit(n_shards)).alias("shard"))
        shards = materialize(by_shard.agg(sorted_examples.alias("examples")))
        for _ in range(self.epochs):
            deltas = self._epoch(shards, values, state)
            state[:, deltas["feature"]] += (
                np.array([deltas["z"], deltas["n"]]) / n_shards
            )
        return self.weights(*state)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the ``z`` and ``n`` accumulators."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _epoch(
        self, shards: DataFrame, values: np.ndarray, state: np.ndarray
    ) -> pa.Table:
        broadcast = shards.sparkSession.sparkContext.broadcast((values, state))

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    self._learn(shard.values, *broadcast.value)
                    for shard in batch["examples"]
                )

        deltas = (
            shards.mapInArrow(train_partition, "feature long, z float, n float")
            .groupBy("feature")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        broadcast.destroy()
        return deltas

    def _learn(
        self, shard: pa.Array, values: np.ndarray, initial_state: np.ndarray
    ) -> pa.RecordBatch:
        """Run one pass over a shard and return the ``z`` and ``n`` deltas of updated features."""
        _, labels, features = shard.flatten()
        z, n = state = initial_state.copy()
        for active_features, label in zip(to_numpy_arrays(features), labels.to_numpy()):
            indices = np.append(active_features, len(values) - 1)
            weights = self.weights(z[indices], n[indices])
            gradient = (logistic(weights @ values[indices]) - label) * values[indices]
            new_n = n[indices] + gradient**2
            z[indices] += (
                gradient - weights * (np.sqrt(new_n) - np.sqrt(n[indices])) / self.alpha
            )
            n[indices] = new_n
        updated_features = np.flatnonzero((state != initial_state).any(axis=0))
        deltas = (state - initial_state)[:, updated_features].astype(np.float32)
        return pa.record_batch([updated_features, *deltas], names=["feature", "z", "n"])


def logistic[T](margin: T) -> T:
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)
