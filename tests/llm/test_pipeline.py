import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import replace_words, prose, with_clashing_columns, write_corpus
from wattvault.llm.tables import CorpusTables
from wattvault.runtime import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (prose(seed, 100, lang), lang)
        for seed, lang in enumerate(["en"] * 50 + ["de"] * 10)
    ]
    # The password is made up for the test.
    secret_text = f"{prose(70)} password=madeup12345 {prose(71)}"
    dirty = [
        "too short",
        None,
        "the same again " * 30,
        clean[0][0],
        replace_words(clean[1][0], 9),
        secret_text,
    ]
    texts = [*clean, *((text, "en") for text in dirty)]
    rows = [
        (doc_id, text, lang, "site", text and len(text))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    corpus = write_corpus(
        tmp_path,
        {"documents": rows, "labels": [(doc_id, 1, 0) for doc_id in range(60)]},
    )
    docs_df = with_clashing_columns(CorpusTables(spark, corpus).documents())
    docs_df = docs_df.selectExpr(
        "*", "'mine' AS kept", "'mine' AS secrets", "'mine' AS copies"
    )

    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus), name))
    _, filtered_df, deduplicated_df, redacted_df, resampled_df, tokenized_df = results

    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    assert_same_rows(filtered_df, docs_df.where("doc_id NOT IN (60, 61, 62)"))
    assert_same_rows(deduplicated_df, filtered_df.where("doc_id NOT IN (63, 64)"))
    assert_same_rows(
        redacted_df.where("doc_id < 65"), deduplicated_df.where("doc_id < 65")
    )
    redacted_text = secret_text.replace("password=madeup12345", "[REDACTED]")
    assert_same_rows(
        redacted_df.where("doc_id = 65").select("text", "n_chars"),
        [(redacted_text, len(redacted_text))],
    )
    assert resampled_df.subtract(redacted_df).isEmpty()
    doc_counts = dict(resampled_df.groupBy("lang").count().collect())
    assert doc_counts == pytest.approx({"en": 41, "de": 21}, abs=6)
    assert_same_rows(
        tokenized_df.where("decodes_to_text").select("doc_id"),
        resampled_df.select("doc_id"),
    )


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, name):
    rows = corpus_pipeline.run(spark, request.getfixturevalue(name)).collect()
    assert bool(rows) == (name == "odd_corpus")
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.ids) >= 20 for row in rows
    )
