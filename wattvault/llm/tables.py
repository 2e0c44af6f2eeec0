"""Corpus table readers and size-limited sampling of labelled documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64


@dataclass(frozen=True)
class CorpusTables:
    """Reader for the corpus tables stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents by ``doc_id``."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Join ``docs`` on ``doc_id`` with up to ``max_labels`` distinct rows of ``labels``.

    Rows are sampled by hash, so the result is deterministic. The limit keeps the sample small
    enough to broadcast, which avoids shuffling the corpus.
    """
    sample = (
        labels.distinct().orderBy(xxhash64("doc_id"), *labels.columns).limit(max_labels)
    )
    return docs.join(broadcast(sample), "doc_id")
