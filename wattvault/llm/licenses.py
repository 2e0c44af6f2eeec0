"""Detect licences using the Dice coefficient between the word bigrams of texts and templates.

A licence rarely spans a whole document, so every *passage* is compared: every run of consecutive
lines and sentences, up to the full text. For sets of a and b bigrams, a coefficient of t requires
an overlap of t * (a + b) / 2, which allows two filters with no false negatives:

- Length filter: the set sizes must be within a factor of (2 - t) / t of each other.
- Prefix filter: at least k = ceil(b * t / (2 - t)) template bigrams must occur, so a match contains
  at least one of any b - k + 1 of them. These are the *anchors*; texts without any are skipped.
"""

from fractions import Fraction
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattvault.llm.frames import left_join_results
from wattvault.llm.text import (
    content_hash,
    let,
    null_to_empty,
    pair_hashes,
    extract_words,
)
from wattvault.operators.crowding import broadcast_if_small, salted_join
from wattvault.runtime import materialize, create_small_dataframe
from wattvault.sources.intermediate import workspace

_MATCHES_SCHEMA = "array<struct<license:string,dice:double>>"
_SWEEP_STATE_SCHEMA = (
    "struct<recent:array<long>,passages:array<struct<size:long,shared:array<long>>>,"
    "best:array<double>>"
)
_MAX_ANCHORS = 20_000
# Normalise the spelling variants and URL prefixes that licence texts use interchangeably.
_TEXT_REPLACEMENTS = {
    "licenc": "licens",
    "https://": "",
    "http://": "",
    "www.": "",
    "&": " and ",
}


def load_bundled_templates(spark: SparkSession) -> DataFrame:
    """Load the ``license`` and ``text`` of common short licences and the notices of long ones."""
    source = (files(__package__) / "license_templates.txt").read_text(encoding="utf-8")
    entries = (entry.split("\n", 1) for entry in source.split("\n== ")[1:])
    return create_small_dataframe(
        spark, {"license": "string", "text": "string"}, entries
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Add ``licenses``: each ``license`` found in ``text`` with its best ``dice``, highest first.

    A passage matches the licence of its most similar template if the score reaches ``threshold``.
    Tied templates all match. The list is empty for null or empty text. Case, punctuation and layout
    are ignored.

    Args:
        templates: Any number of ``text`` variants per ``license``. Templates with a null name or
            fewer than two words are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_dice = Fraction(threshold).limit_denominator()
    size_ratio = min_dice / (2 - min_dice)
    with workspace(docs.sparkSession, "licenses") as materialize_fn:
        postings = materialize_fn(_build_postings(templates))
        texts = materialize_fn(
            _filter_texts_by_anchors(docs, _select_anchor_bigrams(postings, size_ratio))
        )
        candidates = texts.join(
            _find_candidate_templates(texts, postings, size_ratio), "address"
        )
        best_scores = _best_dice(_pieces(col("text")), col("templates"), min_dice)
        matches = _rank_licenses(col("templates.license"), best_scores).alias(
            "licenses"
        )
        results = materialize(candidates.select("address", matches), "licenses")
    return left_join_results(docs, content_hash("text"), results).withColumn(
        "licenses", coalesce("licenses", array().cast(_MATCHES_SCHEMA))
    )


def _build_postings(templates: DataFrame) -> DataFrame:
    """Build an inverted index from ``bigram`` to ``template``, with bigram length in ``chars``."""
    bigram_length = length(concat(get("words", col("at")), get("words", col("at") + 1)))
    return (
        templates.where(col("license").isNotNull())
        .select("license", _normalised_words(col("text")).alias("words"))
        .withColumn("template", xxhash64("license", "words"))
        .select("*", posexplode(pair_hashes(col("words"))).alias("at", "bigram"))
        .select("license", "template", "bigram", bigram_length.alias("chars"))
        .distinct()
        .withColumn("template_size", F.count("*").over(Window.partitionBy("template")))
    )


def _select_anchor_bigrams(
    postings: DataFrame, size_ratio: Fraction
) -> list[int] | None:
    """Return the anchor bigrams, or None if there are too many for filtering to be worthwhile.

    Every match contains at least one. The longest bigrams are chosen because long words are rare.
    """
    rank = row_number().over(Window.partitionBy("template").orderBy("chars", "bigram"))
    is_anchor = _meets_ratio(rank.cast("long"), col("template_size"), size_ratio)
    anchor_postings = postings.withColumn("is_anchor", is_anchor).where("is_anchor")
    anchors = anchor_postings.select("bigram").distinct().take(_MAX_ANCHORS + 1)
    return (
        sorted(row.bigram for row in anchors) if len(anchors) <= _MAX_ANCHORS else None
    )


def _filter_texts_by_anchors(docs: DataFrame, anchors: list[int] | None) -> DataFrame:
    """Return each distinct ``text`` containing an anchor, with its content hash as ``address``."""
    texts = docs.select("text", _bigram_hashes(col("text")).alias("bigrams"))
    if anchors is not None:
        # Use a SQL string, as ``isin`` would make a JVM call for each of thousands of values.
        anchor_literals = ", ".join(f"{anchor}L" for anchor in anchors) or "NULL"
        texts = texts.where(f"exists(bigrams, bigram -> bigram IN ({anchor_literals}))")
    return texts.select("text").distinct().withColumn("address", content_hash("text"))


def _find_candidate_templates(
    texts: DataFrame, postings: DataFrame, size_ratio: Fraction
) -> DataFrame:
    """Collect, per ``address``, the ``templates`` with enough overlap and their shared bigrams."""
    bigram = explode(array_distinct(_bigram_hashes(col("text")))).alias("bigram")
    return (
        salted_join(
            texts.select("address", bigram), broadcast_if_small(postings), ["bigram"]
        )
        .groupBy("address", "license", "template", "template_size")
        .agg(collect_list("bigram").alias("bigrams"))
        .where(
            _meets_ratio(_array_size(col("bigrams")), col("template_size"), size_ratio)
        )
        .groupBy("address")
        .agg(
            collect_list(struct("license", "template_size", "bigrams")).alias(
                "templates"
            )
        )
    )


def _pieces(text: Column) -> Column:
    """Split text into segments at line and sentence boundaries.

    Each segment has its ``bigrams`` and a ``link``, the bigram joining it to the previous segment.
    """

    def build_segments(segments: Column) -> Column:
        def build_segment(words: Column, index: Column) -> Column:
            boundary_bigram = xxhash64(
                element_at(get(segments, index - 1), -1), words[0]
            )
            return struct(
                array_distinct(pair_hashes(words)).alias("bigrams"),
                boundary_bigram.alias("link"),
            )

        return transform(segments, build_segment)

    segment_words = transform(split(text, r"\n|(?<=[.!?])\s"), _normalised_words)
    return let(F.filter(segment_words, lambda words: size(words) > 0), build_segments)


def _best_dice(segments: Column, templates: Column, min_dice: Fraction) -> Column:
    """Return each template's highest Dice coefficient over its matching passages, or 0 if none.

    A single pass tracks the ``passages`` ending at the current segment, shortest first, until they
    are too large to match any template. ``recent`` holds distinct bigrams, latest first, so a
    passage's bigrams are the first ``size`` entries and it only stores its ``shared`` counts.
    """
    max_template_size = array_max(templates.template_size)
    max_size = ceil(max_template_size * float((2 - min_dice) / min_dice)).cast("int")

    def update_state(state: Column, segment: Column) -> Column:
        added_bigrams = array_union(segment.bigrams, array(segment.link))
        recent_bigrams = F.slice(array_union(added_bigrams, state.recent), 1, max_size)
        overlaps = transform(_shared_bigrams(segment.bigrams, templates), _array_size)
        new_passage = struct(
            _array_size(segment.bigrams).alias("size"), overlaps.alias("shared")
        )
        candidates = concat(
            array(new_passage), _extend_passages(state, added_bigrams, templates)
        )

        def prune_passages(passages: Column) -> Column:
            # Equal-sized passages have the same bigrams. Deduplicate them so that repeated lines
            # do not grow the state.
            def should_keep(passage: Column, index: Column) -> Column:
                is_duplicate = passage.size.eqNullSafe(get(passages, index - 1).size)
                return (passage.size <= max_size) & ~is_duplicate

            return F.filter(passages, should_keep)

        def build_state(passages: Column) -> Column:
            return struct(
                recent_bigrams,
                passages,
                aggregate(passages, state.best, update_best_scores),
            )

        return let(let(candidates, prune_passages), build_state).cast(
            _SWEEP_STATE_SCHEMA
        )

    def update_best_scores(best_scores: Column, passage: Column) -> Column:
        def compute_dice(overlap: Column, template: Column) -> Column:
            total_size = passage.size + template.template_size
            return when(
                _meets_ratio(2 * overlap, total_size, min_dice),
                2 * overlap / total_size,
            )

        def merge_top_scores(scores: Column) -> Column:
            def update_score(old: Column, new: Column) -> Column:
                return greatest(old, when(new == array_max(scores), new))

            return zip_with(best_scores, scores, update_score)

        return let(zip_with(passage.shared, templates, compute_dice), merge_top_scores)

    initial_state = struct(array(), array(), array_repeat(lit(0.0), size(templates)))
    return aggregate(
        segments, initial_state.cast(_SWEEP_STATE_SCHEMA), update_state
    ).best


def _extend_passages(state: Column, added_bigrams: Column, templates: Column) -> Column:
    """Extend each passage in ``state`` with the ``added_bigrams`` it does not already contain."""

    def find_positions(bigrams: Column) -> Column:
        return transform(bigrams, lambda bigram: array_position(state.recent, bigram))

    def extend_all(bigram_positions: Column) -> Column:
        def extend_passage(passage: Column) -> Column:
            def add_unseen_count(count: Column, positions: Column) -> Column:
                return count + size(
                    F.filter(positions, lambda pos: (pos == 0) | (pos > passage.size))
                )

            return struct(
                add_unseen_count(passage.size, bigram_positions.added).alias("size"),
                zip_with(
                    passage.shared, bigram_positions.shared, add_unseen_count
                ).alias("shared"),
            )

        return transform(state.passages, extend_passage)

    shared_positions = transform(
        _shared_bigrams(added_bigrams, templates), find_positions
    )
    return let(
        struct(
            find_positions(added_bigrams).alias("added"),
            shared_positions.alias("shared"),
        ),
        extend_all,
    )


def _shared_bigrams(bigrams: Column, templates: Column) -> Column:
    return transform(
        templates, lambda template: array_intersect(template.bigrams, bigrams)
    )


def _array_size(items: Column) -> Column:
    return size(items).cast("long")


def _rank_licenses(names: Column, best_scores: Column) -> Column:
    """Return the distinct matched licences, ordered by descending score and then by name."""

    def deduplicate(ranked: Column) -> Column:
        def is_best_match(match: Column, index: Column) -> Column:
            return (match.rank < 0) & (
                array_position(ranked.license, match.license) == index + 1
            )

        best_matches = F.filter(ranked, is_best_match)
        return transform(best_matches, lambda match: struct(match.license, -match.rank))

    def build_sort_key(dice: Column, name: Column) -> Column:
        return struct((-dice).alias("rank"), name.alias("license"))

    return let(
        sort_array(zip_with(best_scores, names, build_sort_key)), deduplicate
    ).cast(_MATCHES_SCHEMA)


def _normalised_words(text: Column) -> Column:
    normalised = lower(null_to_empty(text))
    for variant, replacement in _TEXT_REPLACEMENTS.items():
        normalised = replace(normalised, lit(variant), lit(replacement))
    return extract_words(normalised, r"[\p{L}\p{N}]+")


def _bigram_hashes(text: Column) -> Column:
    return pair_hashes(_normalised_words(text))


def _meets_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator
