import numpy as np
from pyspark.sql.functions import ifnull, lit

from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_by_doc_id,
    documents,
    replace_words,
    prose,
    with_clashing_columns,
)
from wattvault.llm import fingerprints
from wattvault.llm.fingerprints import (
    BUCKETS,
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint_similarity,
    with_fingerprint,
)
from wattvault.llm.tables import CorpusTables
from wattvault.runtime import create_small_dataframe

PAIR_SCHEMA = {"doc_id": "long", "one": "string", "other": "string"}


def quartile_codes(digest: str) -> list[int]:
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[3:]
        for shift in (6, 4, 2, 0)
    ]


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]]
) -> list[float]:
    df = create_small_dataframe(
        spark, PAIR_SCHEMA, [(i, *pair) for i, pair in enumerate(pairs)]
    )
    df = with_fingerprint(with_fingerprint(df, "one", "one"), "other", "other")
    return collect_by_doc_id(
        df.withColumn("near", fingerprint_similarity("one", "other")), "near"
    )


def test_digest_encodes_quartiles_of_reference_triplet_counts(spark):
    text = prose(1, 1500, "fr")
    data = text.encode() + bytes(4)
    counts = [0] * BUCKETS
    for start in range(len(data) - 4):
        for offsets, multiplier in fingerprints._TRIPLETS:
            triplet = sum(data[start + offset] << 8 * offset for offset in offsets)
            counts[triplet * multiplier % 2**64 * BUCKETS >> 64] += 1
    quartiles = [sorted(counts)[BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
    (digest,) = collect_by_doc_id(
        with_fingerprint(documents(spark, [text])), "fingerprint"
    )
    assert quartile_codes(digest) == [
        sum(count > bound for bound in quartiles) for count in counts
    ]


def test_similarity_decreases_with_more_edits(spark):
    text = prose(1, 400)
    edited_texts = [replace_words(text, *range(0, 400, step)) for step in (400, 20, 5)]
    scores = compute_similarities(
        spark, [(text, other) for other in [text, *edited_texts, prose(2, 400, "de")]]
    )
    assert scores[0] == 1 and scores[1] > 0.95 and scores[-1] < 0.3
    assert (np.diff(scores) < 0).all()


def test_fingerprint_covers_end_of_long_text_and_treats_null_as_empty(spark):
    prefix = prose(1, 30_000)
    pairs = [
        (prefix + prose(2, 9000, "de"), prefix + prose(2, 9000, "fr")),
        (None, ""),
        ("a", "b"),
    ]
    suffix_score, null_empty_score, single_char_score = compute_similarities(
        spark, pairs
    )
    assert suffix_score < 0.9 and null_empty_score == 1 and single_char_score < 1


def test_distance_is_symmetric_bounded_and_propagates_nulls(spark):
    low = "00" * (3 + BUCKETS // 4)
    high = "ff" * (3 + BUCKETS // 4)
    near_low = "020000" + "1b" + "00" * (BUCKETS // 4 - 1)
    pairs = [(low, near_low), (near_low, low), (low, high), (low, None)]
    df = create_small_dataframe(
        spark, PAIR_SCHEMA, [(i, *pair) for i, pair in enumerate(pairs)]
    )
    scores = collect_by_doc_id(
        df.withColumn("score", fingerprint_distance("one", "other")), "score"
    )
    assert scores == [2 * 8 + 1 + 2 + 6, 25, MAX_DISTANCE, None]


def test_every_row_gets_a_deterministic_fingerprint(spark, corpus):
    docs = CorpusTables(spark, corpus).documents()
    rows = (
        with_fingerprint(docs).select(ifnull("text", lit("")), "fingerprint").collect()
    )
    assert len(rows) == docs.count()
    assert len(set(rows)) == len({text for text, _ in rows})
    assert all(len(quartile_codes(digest)) == BUCKETS for _, digest in rows)


def test_preserves_other_columns(spark):
    assert_clashing_columns_kept(
        with_fingerprint(with_clashing_columns(documents(spark, ["a"])))
    )
