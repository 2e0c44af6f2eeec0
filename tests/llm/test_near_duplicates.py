import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_by_doc_id,
    documents,
    replace_words,
    prose,
    read_table,
    with_clashing_columns,
)
from wattvault.llm import bucket_links
from wattvault.llm.circulant import (
    SIGNATURE_LENGTH,
    CirculantMinHash,
    rows_per_band,
    shingle_sets,
)
from wattvault.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wattvault.llm.queries import duplicate_groups
from wattvault.llm.sql import load_statement
from wattvault.runtime import create_small_dataframe


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_components(
    rows: list[tuple[int | None, str | None]], threshold: str
) -> list[tuple]:
    """Return each row's ID, shingle count, component ID and keep flag, using all-pairs Jaccard similarity."""
    doc_shingles = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        intersection_size = len(left & right)
        if intersection_size and intersection_size >= Fraction(threshold) * len(
            left | right
        ):
            old_label, new_label = labels[i], labels[j]
            labels = [new_label if label == old_label else label for label in labels]
    doc_ids_by_label = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels):
        doc_ids_by_label[label].add(doc_id)
    min_ids = [min(doc_ids_by_label[label] - {None}, default=None) for label in labels]
    return [
        (row[0], len(ngrams), min_id, row[0] == min_id)
        for row, ngrams, min_id in zip(rows, doc_shingles, min_ids)
    ]


def family(seed: int, n_variants: int, max_edits: int) -> list[str]:
    rng = random.Random(seed)
    base_text = prose(seed, 120)
    edit_positions = (
        rng.sample(range(120), rng.randint(1, max_edits)) for _ in range(n_variants)
    )
    return [replace_words(base_text, *positions) for positions in edit_positions]


@pytest.fixture
def tiled_nodes(monkeypatch) -> list[int]:
    """Record how many shingle sets each run assigns to tiles, counting a set once per tile."""
    counts, original_tiles = [], bucket_links._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(bucket_links, "_tiles", tiles_spy)
    return counts


def test_signature_values_are_minima_under_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash.draw()
    (shingle_hashes,) = shingle_sets(pa.array([prose(1, 700)]), 5)
    positions = minhash.scatter[shingle_hashes >> np.uint64(44)]
    permutation = minhash.circle[: 2**20]
    expected = [
        permutation[(positions + shift) % 2**20].min()
        for shift in range(SIGNATURE_LENGTH)
    ]
    assert minhash.signatures([shingle_hashes]).tolist() == [expected]


def test_signatures_give_unbiased_jaccard_estimate():
    errors, minhash = [], CirculantMinHash.draw()
    for seed in range(60):
        pair = family(seed, 2, 12)
        left_signature, right_signature = minhash.signatures(
            shingle_sets(pa.array(pair), 5)
        )
        left, right = map(shingles, pair)
        errors.append(
            (left_signature == right_signature).mean()
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_rows_per_band_depends_on_threshold():
    assert [rows_per_band(threshold) for threshold in (0.5, 0.8, 0.85, 1)] == [
        2,
        6,
        7,
        SIGNATURE_LENGTH,
    ]
    with pytest.raises(ValueError):
        rows_per_band(0.01)


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        duplicate_groups(spark, corpus), load_statement("duplicate_groups"), corpus
    )


def test_reference_sql_matches_brute_force(odd_corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_table(odd_corpus, "documents")]
    assert_same_rows(
        run_sql(load_statement("duplicate_groups"), odd_corpus),
        brute_force_components(rows, "0.85"),
    )


def test_components_match_brute_force_near_threshold(spark, tiled_nodes):
    words = prose(9, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    # Pairs sharing 40 and 39 of 50 shingles: exactly at the threshold and just below it.
    boundary_texts = [prose(7, 54), prose(7, 44), prose(8, 54), prose(8, 43)]
    texts = [*family(1, 150, 4), *family(2, 60, 6), *sliding_windows, *boundary_texts]
    random.Random(0).shuffle(texts)
    grouped_df = group_near_duplicates(documents(spark, texts), block_shingles=10_000)
    assert_same_rows(
        grouped_df.drop("text"), brute_force_components(list(enumerate(texts)), "0.8")
    )
    assert tiled_nodes[0] > len(texts)


def test_near_identical_documents_and_shared_passages_skip_tiling(spark, tiled_nodes):
    near_identical = [f"{prose(1, 200)} tail{i}" for i in range(300)]
    overlapping = [f"{prose(2, 90)} {prose(seed, 30)}" for seed in range(100, 400)]
    grouped_df = group_near_duplicates(
        documents(spark, [*near_identical, *[prose(3)] * 300, *overlapping])
    )
    assert collect_by_doc_id(grouped_df, "component_id") == [0] * 300 + [
        300
    ] * 300 + list(range(600, 900))
    assert tiled_nodes == [0]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (5, text_a),
        (2, replace_words(text_a, 3)),
        (2, replace_words(text_a, 3)),
        (None, text_a),
        (7, None),
        (8, " "),
    ]
    rows += [(None, text_b), (None, text_b.upper()), (9, text_c), (9, f"{text_c} ")]
    docs_df = with_clashing_columns(
        create_small_dataframe(spark, {"doc_id": "long", "text": "string"}, rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "size") == ["size"] * 5
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (7,), (8,), (9,), (None,)]
    )
    assert_clashing_columns_kept(group_near_duplicates(docs_df))
