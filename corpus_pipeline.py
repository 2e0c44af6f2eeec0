"""Pipeline that turns raw documents into token IDs for a training data mixture.

Each stage takes the Spark session, the output of the previous stage and the corpus directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    when,
)

from wattvault.llm import bpe
from wattvault.llm.mixing import mix_to_targets, explode_copies
from wattvault.llm.near_duplicates import drop_near_duplicates
from wattvault.llm.quality import apply_quality_rules, with_text_statistics
from wattvault.llm.queries import (
    LANGUAGE_WEIGHTS,
    load_default_vocabulary,
    train_language_classifier,
)
from wattvault.llm.secret_scan import BlobLedger, find_secrets, redacted
from wattvault.llm.tables import CorpusTables
from wattvault.runtime import materialize, scratch_folder
from wattvault.sources.intermediate import workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    stats_df = with_text_statistics(_select_with_document(docs, "source", "text")).drop(
        "text"
    )
    return apply_quality_rules(stats_df, "source").where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per group of near duplicates."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets. No rows are dropped, and documents without secrets are unchanged."""
    ledger = BlobLedger(spark, scratch_folder(spark, "blob_ledger"))
    scanned_df = find_secrets(_select_with_document(docs, "doc_id", "text"), ledger)
    text = redacted("text", "secrets")
    document = col("document")
    masked = document.withField("text", text).withField(
        "n_chars", length(text).cast("long")
    )
    cleaned = when(size("secrets") > 0, masked).otherwise(document)
    return scanned_df.select(inline(array(cleaned)))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language gets its target share of the input token count."""
    classifier = train_language_classifier(
        docs, CorpusTables(spark, sf_dir).labels(), LANGUAGE_WEIGHTS
    )
    mixed_df = mix_to_targets(
        _select_with_document(docs, "doc_id", "text"), classifier, LANGUAGE_WEIGHTS
    )
    return explode_copies(mixed_df).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether they decode to the original text."""
    vocabulary = load_default_vocabulary()
    hashed_df = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    encoded_df = bpe.encode(
        hashed_df, vocabulary, keep=["doc_id", "lang", "source", "text_sha256"]
    )
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (sha2("decoded", 256) == col("text_sha256")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("mixing", mix_languages),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = CorpusTables(spark, sf_dir).documents()
    *filters, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus_pipeline") as checkpoint:
        for _, stage in filters:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _select_with_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct that operators won't overwrite."""
    return docs.select(*columns, struct("*").alias("document"))
