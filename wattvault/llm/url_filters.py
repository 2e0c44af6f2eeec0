"""Check each captured URL against the blocklists and allowlists as of its fetch time.

Each list is a change log of timestamped entries. The entries of a *rule* (one pattern on one list)
are converted to validity intervals, and an as-of join finds the interval active at each fetch time.

Timestamps are truncated to seconds, and each rule's timeline is partitioned by day, with a daily
summary linking the partitions. This bounds skew from popular hosts and frequently updated rules:
no task sorts more than one day's worth of seconds per rule, and each capture is compared with at
most one interval per rule.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    last,
    lead,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
)

from wattvault.functions.columns import look_up
from wattvault.llm.frames import left_join_results
from wattvault.operators.crowding import salted_join
from wattvault.runtime import materialize
from wattvault.sources.intermediate import workspace

ACTIONS = ("remove", "allow", "block")
"""Valid entry actions, in increasing order of precedence for breaking ties."""

_RULE_KEY = ("list_name", "pattern")
_SECONDS_PER_DAY = 86_400
_MAX_UNIX_SECONDS = 253_402_300_799
# Optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]]*\]|[^/?#:\\\s]*)[^/?#]*([^?#\s]*)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the Unix-second intervals when each ``list_name`` blocked or allowed each ``pattern``.

    ``valid_from`` is the entry's ``effective_at``, or the epoch if that is null. ``valid_to``
    (exclusive) is the time of the rule's next entry, or null for the last. Entries without a host
    or a known ``action`` are ignored, and a null list name is treated as the empty string.

    A pattern is a domain, which also matches subdomains, with an optional path, which also matches
    subpaths. Scheme, userinfo, port, query, fragment and domain case are ignored.
    """
    labels, segments = _parse_url("pattern")
    effective_time = coalesce(_to_unix_seconds("effective_at"), lit(0))
    changes = (
        entries.where((size(labels) > 0) & col("action").isin(*ACTIONS))
        .select(
            coalesce("list_name", lit("")).alias("list_name"),
            _build_pattern(labels, segments).alias("pattern"),
            _floor_to_day(effective_time).alias("day"),
            effective_time.alias("valid_from"),
            _action_precedence().alias("precedence"),
        )
        .groupBy(*_RULE_KEY, "day", "valid_from")
        .agg(lit(list(ACTIONS))[F.max("precedence")].alias("action"))
    )
    across_days = Window.partitionBy(*_RULE_KEY).orderBy("day")
    days = changes.groupBy(*_RULE_KEY, "day").agg(F.min("valid_from").alias("first"))
    days = days.select(
        *_RULE_KEY, "day", lead("first").over(across_days).alias("on_a_later_day")
    )
    within_day = Window.partitionBy(*_RULE_KEY, "day").orderBy("valid_from")
    valid_to = coalesce(lead("valid_from").over(within_day), "on_a_later_day")
    return (
        changes.join(days, [*_RULE_KEY, "day"])
        .select(*_RULE_KEY, "action", "valid_from", valid_to.alias("valid_to"))
        .where(col("action") != "remove")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matched rule for each ``url`` as of its ``fetched_at``.

    Among active rules on all lists, the longest domain wins, then the longest path, then block
    over allow. ``matched_list``, ``matched_pattern`` and ``matched_action`` identify that rule.
    They are null, and the capture is not blocked, if no rule matches or the URL is null or has no
    host. Captures with a null fetch time are checked against the final state of the lists.

    Args:
        entries: Rows of ``list_name``, ``pattern``, ``action`` and ``effective_at``, as
            described in ``validity_intervals``.
    """
    fetch_time = coalesce(_to_unix_seconds("fetched_at"), lit(_MAX_UNIX_SECONDS))
    visit = struct(col("url").alias("url"), fetch_time.alias("second"))
    with workspace(captures.sparkSession, "url_filter") as persist:
        intervals = persist(validity_intervals(entries))
        candidates = persist(
            _join_candidate_rules(
                persist(captures.select(visit.alias("visit")).distinct()), intervals
            )
        )
        active_rules = _actions_as_of(
            candidates.select(*_RULE_KEY, "second").distinct(), intervals
        )
        labels, segments = _parse_url("pattern")
        priority = struct(
            size(labels), size(segments), _action_precedence(), *_RULE_KEY, "action"
        )
        decisions = (
            salted_join(candidates, active_rules, [*_RULE_KEY, "second"])
            .groupBy("visit")
            .agg(F.max(priority).alias("best"))
            .select("visit", "best.list_name", "best.pattern", "best.action")
            .toDF("visit", "matched_list", "matched_pattern", "matched_action")
        )
        decisions = materialize(decisions, "url_decisions")
    with_decisions = left_join_results(captures, visit, decisions)
    return with_decisions.withColumn(
        "blocked", col("matched_action").eqNullSafe("block")
    )


def _join_candidate_rules(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each visit to every rule that matches its URL, regardless of validity interval.

    Each URL is exploded into the patterns that could match it, up to the deepest listed pattern.
    """
    max_labels, max_segments = (
        depth or 0
        for depth in intervals.agg(
            *map(F.max, map(size, _parse_url("pattern")))
        ).first()
    )
    labels, segments = _parse_url("visit.url")
    n_labels = sequence(lit(0), least(size("labels"), lit(max_labels)))
    n_segments = sequence(lit(0), least(size("segments"), lit(max_segments)))
    candidate_pattern = _build_pattern(
        F.slice("labels", -col("n_labels"), col("n_labels")),
        F.slice("segments", 1, col("n_segments")),
    )
    candidates = (
        visits.withColumns({"labels": labels, "segments": segments})
        .withColumn("n_labels", explode(array_remove(n_labels, 0)))
        .withColumn("n_segments", explode(n_segments))
        .select("visit", "visit.second", candidate_pattern.alias("pattern"))
    )
    return salted_join(candidates, intervals.select(*_RULE_KEY).distinct(), ["pattern"])


def _actions_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the active ``action`` for each rule and ``second``, dropping lookups with none."""
    starts = intervals.withColumnRenamed("valid_from", "second")
    day_start = _floor_to_day(col("second"))
    multi_day = starts.where(
        col("valid_to").isNull() | (col("valid_to") > day_start + _SECONDS_PER_DAY)
    )
    carried_forward = _latest(
        lookups.withColumn("second", day_start).distinct(), multi_day
    )
    return _latest(lookups, starts.unionByName(carried_forward), day_start).drop(
        "valid_to"
    )


def _latest(
    lookups: DataFrame, starts: DataFrame, *partition_cols: Column
) -> DataFrame:
    """As-of join each lookup to the ``action`` and ``valid_to`` of the last interval to start.

    Lookups that fall outside that interval, or have none, are dropped.
    """
    is_lookup = col("action").isNull()
    window = Window.partitionBy(*_RULE_KEY, *partition_cols).orderBy(
        "second", is_lookup
    )
    interval = when(~is_lookup, struct("action", "valid_to"))
    return (
        starts.unionByName(lookups, allowMissingColumns=True)
        .withColumn("latest", last(interval, ignorenulls=True).over(window))
        .where(is_lookup & col("latest").isNotNull())
        .select(*_RULE_KEY, "second", "latest.*")
        .where(col("valid_to").isNull() | (col("second") < col("valid_to")))
    )


def _parse_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _action_precedence() -> Column:
    return look_up("action", {action: index for index, action in enumerate(ACTIONS)})


def _to_unix_seconds(time_col: str) -> Column:
    return F.unix_seconds(col(time_col).cast("timestamp"))


def _floor_to_day(unix_seconds: Column) -> Column:
    return unix_seconds - pmod(unix_seconds, lit(_SECONDS_PER_DAY))
