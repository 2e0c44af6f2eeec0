"""Incrementally scan every version of a corpus for credentials.

A text is identified by its SHA-256 (*blob*) and a rule by a hash of its definition (*version*).
A ledger records the rule versions each blob was scanned with and their findings. Each run scans
only the (blob, version) pairs missing from the ledger, then joins the findings to every path that
contains the blob. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wattvault.functions.columns import ColumnOrName, to_column, look_up
from wattvault.llm.frames import left_join_results
from wattvault.llm.text import (
    content_hash,
    chunked_substring,
    let,
    null_to_empty,
    chunk_text,
)
from wattvault.runtime import materialize
from wattvault.sources.files import Folder

_LEDGER_SCHEMA = "blob binary, versions array<string>, findings array<struct<version:string,start:int,end:int>>"
_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    A match whose ``group`` has fewer than ``min_chars`` characters is dropped. A finding's span
    is the whole match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Generic secrets: credential assignments, cloud access keys and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus well-known key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?s:.*?)"
        r"(?:-----END [A-Z ]{0,24}PRIVATE KEY-----|\z)",
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
)


@dataclass(frozen=True)
class BlobLedger:
    """An append-only table in ``folder`` of scanned rule ``versions`` and ``findings`` by ``blob``.

    A scan and its results share a row, so an interrupted run never marks a blob as scanned
    without its findings. Duplicate rows from separate runs are harmless.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the current ledger rows."""
        Folder(self.spark, self.folder).create()
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def update(self, history: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan each ``text`` in ``history`` with the rules not yet applied to it.

        Texts are deduplicated first to avoid skew from heavily repeated ones. The ledger join
        reuses that shuffle, so texts are shuffled only once and nothing is broadcast, regardless
        of the ledger's size.
        """
        blobs = history.select(
            content_hash("text").alias("blob"), null_to_empty("text").alias("text")
        )
        required_versions = lit([rule.version for rule in rules])
        seen = (
            self.read()
            .groupBy("blob")
            .agg(flatten(collect_set("versions")).alias("seen"))
        )
        missing_versions = coalesce(
            array_except(required_versions, "seen"), required_versions
        )
        pending_blobs = (
            blobs.dropDuplicates(["blob"])
            .join(seen.hint("merge"), "blob", "left")
            .select("blob", "text", missing_versions.alias("versions"))
            .where(size("versions") > 0)
        )
        _scan(pending_blobs, rules).write.mode("append").parquet(self.folder)

    def secrets(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the ``secrets`` of each ``blob`` with findings, considering only ``rules``."""
        index_by_version = {rule.version: index for index, rule in enumerate(rules)}
        kinds = lit([rule.kind for rule in rules])
        sorted_findings = sort_array(collect_set(struct("start", "place", "end")))

        def to_span(finding: Column) -> Column:
            return struct(kinds[finding.place], finding.start, finding.end)

        return (
            self.read()
            .select("blob", inline("findings"))
            .withColumn("place", look_up("version", index_by_version))
            .where(col("place").isNotNull())
            .groupBy("blob")
            .agg(
                transform(sorted_findings, to_span).cast(_SPANS_SCHEMA).alias("secrets")
            )
        )


def find_secrets(
    history: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[Rule] = RULES,
    *,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and add a ``secrets`` column to ``history``.

    ``secrets`` lists the ``kind``, ``start`` and ``end`` (in code points, end exclusive) of every
    finding, sorted by start and then by rule order. It is empty for a clean, empty or null
    ``text``. Findings of different kinds may overlap.

    Args:
        history: Documents to scan, with any number of versions each.
        path: The columns that locate a document version. Values may be null or non-unique.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    rules = list(dict.fromkeys(rules))
    ledger.update(history, rules)
    findings = materialize(ledger.secrets(rules), "secrets")
    return left_join_results(history, content_hash("text"), findings, path).withColumn(
        "secrets", coalesce("secrets", array().cast(_SPANS_SCHEMA))
    )


def redacted(
    text: ColumnOrName, secrets: ColumnOrName, mask: str = "[REDACTED]"
) -> Column:
    """Replace each run of overlapping or adjacent ``secrets`` with a single ``mask``.

    Text without secrets, including null, is returned unchanged.
    """
    text, secrets = to_column(text), to_column(secrets)
    # Any gap between the k-th sorted end and the (k + 1)-th start is outside every span.
    gaps = arrays_zip(
        array_prepend(sort_array(secrets.end), 0).alias("start"),
        array_append(secrets.start, length(text)).alias("end"),
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | i.isin(0, size(secrets))
    )

    def extract_unmasked(chunks: Column) -> Column:
        return transform(
            unmasked, lambda gap: chunked_substring(chunks, gap.start, gap.end)
        )

    masked = concat_ws(mask, let(chunk_text(text), extract_unmasked))
    return when(size(secrets) > 0, masked).otherwise(text)


def _scan(due: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each distinct blob's ``text`` into a ledger row. Offsets are running sums of lengths."""
    matches = flatten(array_compact(array(*map(_match_and_gap_lengths, rules))))
    running_window = Window.partitionBy("blob", "match.version").orderBy("number")
    end = F.sum(col("match.gap") + col("match.length")).over(running_window).cast("int")
    start = col("end") - col("match.length")
    finding = struct("match.version", start.alias("start"), "end")
    return (
        due.select("blob", "versions", matches.alias("matches"))
        .select(
            "blob", "versions", posexplode_outer("matches").alias("number", "match")
        )
        .withColumn("end", end)
        .groupBy("blob", "versions")
        .agg(collect_list(when(col("match.counts"), finding)).alias("findings"))
    )


def _match_and_gap_lengths(rule: Rule) -> Column:
    """Return the length of each match and of the gap before it.

    The result is null if the rule is not pending for the blob or does not match.
    """
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_lengths(part: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            length(part.gap).alias("gap"),
            length(part.whole).alias("length"),
            (length(part.value) >= rule.min_chars).alias("counts"),
        )

    matches = transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), to_lengths
    )
    return when(
        array_contains("versions", rule.version) & text.rlike(rule.pattern), matches
    )
