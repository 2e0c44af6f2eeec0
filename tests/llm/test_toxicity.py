import math
import os
import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_by_doc_id,
    documents,
    edge_case_tables,
    prose,
    read_table,
    with_clashing_columns,
    write_corpus,
)
from wattvault.llm.ftrl import Ftrl
from wattvault.llm.queries import toxicity_scores
from wattvault.llm.toxicity import ToxicityModel, train_toxicity_model
from wattvault.runtime import create_small_dataframe
from wattvault.sources.intermediate import workspace

LABELLED_SCHEMA = {"text": "string", "toxic": "int"}
EXAMPLE_SCHEMA = {"key": "long", "label": "int", "features": "array<int>"}
# Synthetic toxic phrases: a unigram, plus a bigram and a skip-gram of individually benign words.
TOXIC_PHRASES = ["grobnik", "wet sock", "you {} turnip"]
BENIGN_PHRASES = [
    "sock wet",
    "turnip {} you",
    "wet {} day",
    "you",
    "sock",
    "turnip",
    "",
]


def make_text_with_phrase(seed: int, phrase: str, n_words: int = 40) -> str:
    return f"{prose(seed, n_words)} {phrase.format(f'filler{seed}')} {prose(-seed - 10**6, 10)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    phrases = (TOXIC_PHRASES + BENIGN_PHRASES) * 60
    rows = [
        (make_text_with_phrase(seed, phrase), int(phrase in TOXIC_PHRASES))
        for seed, phrase in enumerate(phrases)
    ]
    rows += [(None, 0), ("grobnik", None), ("grobnik", 7), *[rows[-1]] * 200]
    return train_toxicity_model(
        create_small_dataframe(spark, LABELLED_SCHEMA, rows), Ftrl(shard_examples=200)
    )


def test_single_shard_matches_published_ftrl_update_rule(spark):
    learner = Ftrl(alpha=0.5, l1=0.4, epochs=2)
    feature_values = [1.0, 0.5, 0.01, 1.0]
    rows = [(key, int(key % 3 == 0), [key % 3]) for key in range(60)]
    z, n = [0.0] * 4, [0.0] * 4

    def compute_weight(i: int) -> float:
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0.0
            if abs(z[i]) <= learner.l1
            else (math.copysign(learner.l1, z[i]) - z[i]) / denominator
        )

    for _, label, features in rows * 2:
        weights = {i: compute_weight(i) for i in [*features, 3]}
        error = (
            1 / (1 + math.exp(-sum(w * feature_values[i] for i, w in weights.items())))
            - label
        )
        for i, w in weights.items():
            gradient = error * feature_values[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha * w
            )
            n[i] += gradient**2
    examples_df = create_small_dataframe(spark, EXAMPLE_SCHEMA, rows).repartition(3)
    with workspace(spark, "shards") as materialize:
        fitted_weights = learner.fit(
            examples_df, np.array(feature_values[:3]), materialize
        )
    assert (
        fitted_weights == pytest.approx([compute_weight(i) for i in range(4)])
        and fitted_weights[2] == 0
    )


def test_learner_unpickles_on_executors_without_package_installed():
    script = "import pickle, sys; sys.modules['wattvault'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(Ftrl()), check=True
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts = [
        make_text_with_phrase(9000 + i, phrase)
        for i, phrase in enumerate(TOXIC_PHRASES + BENIGN_PHRASES)
    ]
    scores = collect_by_doc_id(model.score(documents(spark, texts)), "score")
    assert (
        min(scores[: len(TOXIC_PHRASES)]) > 0.7
        and max(scores[len(TOXIC_PHRASES) :]) < 0.1
    )
    assert len(model.weights) < 20


def test_classification_is_robust_to_document_length(spark, model):
    texts = [
        make_text_with_phrase(1, "GROBNIK!", 50_000),
        make_text_with_phrase(1, "", 50_000),
        "",
        None,
    ]
    scored_df = model.score(with_clashing_columns(documents(spark, texts)))
    toxic_score, *benign_scores = collect_by_doc_id(scored_df, "score")
    assert (
        toxic_score > 0.7
        and max(benign_scores) < 0.1
        and benign_scores[1] == benign_scores[2]
    )
    assert_clashing_columns_kept(scored_df)


def test_learns_rare_toxic_term_among_many_frequent_neutral_features(spark):
    neutral_texts = [
        " ".join(f"{prefix}x{i}" for i in range(10_000)) for prefix in range(20)
    ]
    rows = [(f"{text} n{i}", i % 2) for text in neutral_texts for i in range(12)]
    rows += [(f"grobnik n{i}", 1) for i in range(20, 25)]
    rows += [(f"n{i}", 0) for i in range(100, 300)]
    model = train_toxicity_model(
        create_small_dataframe(spark, LABELLED_SCHEMA, rows), Ftrl(l1=0.0)
    )
    toxic_score, empty_score = collect_by_doc_id(
        model.score(documents(spark, ["grobnik", ""])), "score"
    )
    assert toxic_score > empty_score


def test_learns_weak_but_significant_feature(spark):
    rows = [(f"grobnik {i}", int(i % 100 < 14)) for i in range(2000)]
    rows += [(f"sock {i}", int(i % 100 < 6)) for i in range(2000, 4000)]
    model = train_toxicity_model(create_small_dataframe(spark, LABELLED_SCHEMA, rows))
    weak_signal_score, neutral_score = collect_by_doc_id(
        model.score(documents(spark, ["grobnik", "sock"])), "score"
    )
    assert weak_signal_score > neutral_score


def test_score_is_one_half_without_training_examples(spark):
    model = train_toxicity_model(create_small_dataframe(spark, LABELLED_SCHEMA))
    assert collect_by_doc_id(model.score(documents(spark, ["any text"])), "score") == [
        0.5
    ]


def test_held_out_precision_and_recall_meet_thresholds(spark):
    corpus = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table(corpus, "labels")}
    rows = [
        row for row in toxicity_scores(spark, corpus).collect() if row.doc_id in labels
    ]
    predicted, actual = np.array(
        [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out]
    ).T
    true_positives = (predicted & actual).sum()
    assert (
        true_positives >= 0.95 * predicted.sum()
        and true_positives >= 0.8 * actual.sum()
    )


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, odd_corpus, tmp_path
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2

    tables = edge_case_tables()
    tables["labels"] = [
        (doc_id, 0, 1 if is_held_out(doc_id) else toxic)
        for doc_id, _, toxic in tables["labels"]
    ]
    tables["documents"] = [
        (doc_id, text, "zz", "zz", 0) for doc_id, text, *_ in tables["documents"]
    ]
    scores_df = toxicity_scores(spark, odd_corpus)
    assert_same_rows(scores_df, toxicity_scores(spark, write_corpus(tmp_path, tables)))
    expected = [(doc_id, is_held_out(doc_id)) for doc_id, *_ in tables["documents"]]
    assert_same_rows(
        scores_df.where("score BETWEEN 0 AND 1").select("doc_id", "held_out"), expected
    )


def test_empty_corpus_has_no_scores(spark, empty_corpus):
    assert toxicity_scores(spark, empty_corpus).isEmpty()
