"""Document-level quality rules and host-level filtering.

If most of a host's documents fail a rule, its other documents are rejected too. Each host's failure
rate is first shrunk towards the mean across hosts using a fitted beta prior (empirical Bayes), so
two bad pages are not enough to reject a host but two thousand are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zip_with,
)

from wattvault.functions.columns import ColumnOrName, to_column
from wattvault.llm.frames import left_join_results
from wattvault.llm.text import (
    WORD_PATTERN,
    let,
    null_to_empty,
    pair_hashes,
    extract_words,
)
from wattvault.operators.crowding import broadcast_if_small
from wattvault.runtime import materialize

_WINDOW_WORDS = 8

# Lower and upper bounds on the prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must satisfy.

    Attributes:
        min_words: Minimum word count.
        max_repeated: Maximum percentage of words within a repeated window.
        max_symbols: Maximum symbol count, as a percentage of the word count.
        max_duplicate_lines: Maximum percentage of lines that duplicate an earlier line.
        max_echoes: Maximum percentage of words that repeat the previous word.
        word_length: Minimum and maximum mean word length.
    """

    min_words: int = 20
    max_repeated: int = 30
    max_symbols: int = 20
    max_duplicate_lines: int = 50
    max_echoes: int = 30
    word_length: tuple[int, int] = (2, 20)

    def broken(self) -> Column:
        """Return the names of the rules that a row from ``with_text_statistics`` fails."""
        n_words, (min_length, max_length) = col("n_words"), self.word_length

        def exceeds_percent(
            count_col: str, percent: int, total: Column = n_words
        ) -> Column:
            return 100 * col(count_col) > percent * total

        failures = {
            "too_short": n_words < self.min_words,
            "repeated_passages": exceeds_percent("n_repeat_words", self.max_repeated),
            "symbols": exceeds_percent("n_symbols", self.max_symbols),
            "duplicate_lines": exceeds_percent(
                "n_dup_lines", self.max_duplicate_lines, col("n_lines")
            ),
            "echoes": exceeds_percent("n_echo_words", self.max_echoes),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in failures.items()))
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, with a ``mean`` and a ``strength`` in pseudo-documents."""

    mean: float
    strength: float

    def shrunk(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)

    def is_exceeded(self, failures: Column, documents: Column) -> Column:
        """Check if a host's rate is over two posterior standard deviations above the prior mean."""
        rate = self.shrunk(failures, documents)
        return rate - self.mean > 2 * sqrt(
            rate * (1 - rate) / (documents + self.strength + 1)
        )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules; all are 0 if ``text`` is null or blank.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (duplicates of an earlier line),
    ``n_repeat_words`` (words in a repeated eight-word window) and ``n_echo_words`` (words equal to
    the previous word). All are computed per row, so no shuffle is needed.
    """
    text = null_to_empty("text")
    metrics = {
        "n_words": lambda tokens, _: size(tokens),
        "word_chars": lambda tokens, _: length(concat_ws("", tokens)),
        "n_symbols": lambda *_: regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": lambda _, lines: size(lines),
        "n_dup_lines": lambda _, lines: size(lines) - size(array_distinct(lines)),
        "n_repeat_words": lambda tokens, _: let(
            _window_hashes(tokens), _count_words_in_repeated_windows
        ),
        "n_echo_words": lambda tokens, _: _count_consecutive_repeats(tokens),
    }

    def compute_statistics(tokens: Column, lines: Column) -> Column:
        fields = (
            metric_fn(tokens, lines).cast("long").alias(name)
            for name, metric_fn in metrics.items()
        )
        return struct(*fields)

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    statistics = zip_with(
        array(extract_words(text)), array(nonblank_lines), compute_statistics
    )
    return docs.drop(*metrics).select("*", inline(statistics))


def apply_quality_rules(
    docs_with_stats: DataFrame,
    host: ColumnOrName,
    rules: QualityRules = QualityRules(),
    *,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Flag which rows from ``with_text_statistics`` to keep.

    Adds ``failed_rules``, the smoothed ``host_failure_rate``, ``host_rejected`` (the rate is
    strictly above ``max_host_rate`` and significantly above the mean across hosts) and ``kept``
    (no rule failed and the host is not rejected). Duplicate rows each count towards their host. A
    row with a null host has no rate and is evaluated on its text alone.

    The input is materialized so that statistics are computed once; drop unneeded columns first.
    """
    checked_docs = materialize(
        docs_with_stats.withColumn("failed_rules", rules.broken()), "measured"
    )
    hosts = checked_docs.groupBy(to_column(host).alias("host")).agg(
        F.count("*").alias("documents"),
        count_if(size("failed_rules") > 0).alias("failures"),
    )
    hosts = materialize(hosts, "hosts")
    prior = fit_prior(hosts)
    host_counts = (col("failures"), col("documents"))
    rate = prior.shrunk(*host_counts)
    should_reject = (rate > max_host_rate) & prior.is_exceeded(*host_counts)
    host_rates = broadcast_if_small(hosts).select(
        "host", rate.alias("host_failure_rate"), should_reject.alias("host_rejected")
    )
    is_rejected = col("host_rejected").eqNullSafe(True)
    return left_join_results(
        checked_docs, to_column(host), host_rates, ["word_chars"]
    ).withColumns(
        {
            "host_rejected": is_rejected,
            "kept": (size("failed_rules") == 0) & ~is_rejected,
        }
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-``host`` ``failures`` and ``documents`` by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the fit. The sampling variance of
    small hosts is subtracted; the less variance remains, the stronger the prior.
    """
    rate = col("failures") / col("documents")
    non_null_hosts = hosts.where(col("host").isNotNull())
    mean, variance, mean_inverse_size = non_null_hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _count_consecutive_repeats(tokens: Column) -> Column:
    return size(F.filter(tokens, lambda word, index: word == get(tokens, index - 1)))


def _window_hashes(tokens: Column) -> Column:
    """Return a 64-bit hash of each eight-word window, built from 2-gram and 4-gram hashes."""
    return pair_hashes(pair_hashes(pair_hashes(tokens), 2), 4)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting to make duplicates adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry.window.isin(
                get(sorted_windows, index - 1).window,
                get(sorted_windows, index + 1).window,
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    indexed_windows = transform(
        windows,
        lambda window, index: struct(window.alias("window"), index.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed_windows), find_repeated_starts), count_covered_words)
    )
