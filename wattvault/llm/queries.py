"""Queries that run each operator over a full corpus table and return flattened results."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    map_entries,
    sha2,
    size,
    struct,
    transform,
)

from wattvault.llm import bpe
from wattvault.llm.domains import DomainClassifier, train_classifier
from wattvault.llm.html_extraction import extract_main_text
from wattvault.llm.licenses import load_bundled_templates, scan_licenses
from wattvault.llm.mixing import mix_to_targets
from wattvault.llm.near_duplicates import group_near_duplicates
from wattvault.llm.quality import apply_quality_rules, with_text_statistics
from wattvault.llm.secret_scan import BASE_RULES, BlobLedger, find_secrets
from wattvault.llm.tables import CorpusTables, labelled_sample
from wattvault.llm.toxicity import train_toxicity_model
from wattvault.llm.vocabulary import Vocabulary
from wattvault.runtime import scratch_folder

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and checksums of both outputs."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode(CorpusTables(spark, data_dir).documents(), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary.from_rank_file(folder / "byte_bpe_50k.tiktoken")


def domain_mixture(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = LANGUAGE_WEIGHTS
) -> DataFrame:
    """Compute how often to sample each document to reach the target token share per language."""
    tables = CorpusTables(spark, data_dir)
    classifier = train_language_classifier(tables.documents(), tables.labels(), weights)
    mixed = mix_to_targets(tables.documents(), classifier, weights)
    top_domain = array_max(
        transform(
            map_entries("posteriors"), lambda entry: struct(entry.value, entry.key)
        )
    )
    return mixed.select(
        "doc_id",
        "source",
        "n_tokens",
        top_domain.key.alias("domain"),
        top_domain.value.alias("posterior"),
        "rate",
        "copies",
    )


def train_language_classifier(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    max_labels: int = 20_000,
) -> DomainClassifier:
    """Train on up to ``max_labels`` high-quality documents for the languages in ``weights``."""
    high_quality_ids = labels.where(col("quality") == 1).select("doc_id")
    examples = labelled_sample(
        docs.select("doc_id", "text", "lang"), high_quality_ids, max_labels
    )
    return train_classifier(
        examples.select("text", col("lang").alias("domain")), weights
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the secret spans in each document. Pass ``ledger_dir`` to scan incrementally."""
    ledger = BlobLedger(spark, ledger_dir or scratch_folder(spark, "blob_ledger"))
    scanned = find_secrets(CorpusTables(spark, data_dir).documents(), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(CorpusTables(spark, data_dir).pages())
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result, using ``source`` as the host."""
    with_stats = with_text_statistics(
        CorpusTables(spark, data_dir).documents().select("doc_id", "source", "text")
    )
    base_rules = lit(["too_short", "repeated_passages"])
    return apply_quality_rules(with_stats.drop("text"), "source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        "host_failure_rate",
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    max_labels: int = 100_000,
) -> DataFrame:
    """Score each document for toxicity with a model trained on up to ``max_labels`` labels.

    A quarter of the documents are marked ``held_out`` and excluded from training for evaluation.
    """
    tables = CorpusTables(spark, data_dir)
    docs = tables.documents().select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = (
        tables.labels()
        .where(~held_out & col("toxic").isNotNull())
        .select("doc_id", "toxic")
    )
    model = train_toxicity_model(labelled_sample(docs, labels, max_labels))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, if any, and all matching licenses."""
    scanned = scan_licenses(
        CorpusTables(spark, data_dir).documents(), load_bundled_templates(spark)
    )
    best_match = get("licenses", 0)
    return scanned.select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        size("licenses").cast("long").alias("n_licenses"),
        concat_ws(",", "licenses.license").alias("licenses"),
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the first of each as ``kept``."""
    grouped = group_near_duplicates(
        CorpusTables(spark, data_dir).documents(), threshold
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
