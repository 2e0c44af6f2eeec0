import random
import re
from itertools import chain, combinations, pairwise

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_by_doc_id,
    documents,
    prose,
    read_table,
    with_clashing_columns,
)
from wattvault.llm import licenses
from wattvault.llm.licenses import load_bundled_templates, scan_licenses
from wattvault.llm.queries import license_matches
from wattvault.runtime import create_small_dataframe

TEMPLATE_SCHEMA = {"license": "string", "text": "string"}
NOTICES = {
    "MIT License": "MIT",
    "Apache License": "Apache-2.0",
    "General Public License, version 3": "GPL-3.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def names(scanned_df) -> list[list[str]]:
    return collect_by_doc_id(
        scanned_df.withColumn("names", col("licenses.license")), "names"
    )


@pytest.mark.parametrize("max_anchors", [0, 1000])
def test_pruned_scan_matches_brute_force_over_all_templates(
    spark, monkeypatch, max_anchors
):
    monkeypatch.setattr(licenses, "_MAX_ANCHORS", max_anchors)
    rng = random.Random(0)
    vocabulary = re.findall(r"\w+", prose(1, 300))
    templates = {
        f"L{i}": rng.choices(vocabulary, k=rng.randint(2, 30)) for i in range(25)
    }
    templates["twin"] = templates["L0"]
    texts = [
        [word if rng.random() > 0.06 else "x" for word in words[rng.randint(0, 5) :]]
        + rng.choices(vocabulary, k=rng.randint(0, 8))
        for words in list(templates.values()) * 20
    ]

    def find_best_matches(words: list[str]) -> list[dict]:
        bigrams = set(pairwise(words))
        template_bigrams = {k: set(pairwise(v)) for k, v in templates.items()}
        dice = {
            k: 2 * len(bigrams & v) / (len(bigrams) + len(v))
            for k, v in template_bigrams.items()
        }
        top_score = max(0.8, *dice.values())
        return [
            {"license": name, "dice": top_score}
            for name in sorted(dice)
            if dice[name] == top_score
        ]

    rows = [(name, " ".join(words)) for name, words in templates.items()]
    rows += [rows[0], (None, rows[1][1]), ("empty", None), ("word", "one")]
    docs = documents(spark, map(" ".join, texts))
    scanned_df = scan_licenses(
        docs, create_small_dataframe(spark, TEMPLATE_SCHEMA, rows)
    )
    expected = list(map(find_best_matches, texts))
    assert (
        collect_by_doc_id(scanned_df, "licenses") == expected
        and 50 < sum(map(bool, expected)) < 450
    )


def test_identifies_each_bundled_license_in_longer_text(spark):
    templates = load_bundled_templates(spark)
    rows = templates.collect()
    comments = [
        "\n".join(f" * {line.upper()}" for line in text.splitlines())
        for _, text in rows
    ]
    texts = [f"{prose(1, 400)}\n\n{comment}\n\n{prose(2, 400)}" for comment in comments]
    detected = names(scan_licenses(documents(spark, texts), templates))
    assert [matches[0] for matches in detected] == [name for name, _ in rows]


@pytest.mark.parametrize("separator", ["\n", " "])
def test_detects_each_bundled_license_in_text_without_blank_lines(spark, separator):
    def embed_in_prose(text: str) -> str:
        paragraphs = [
            " ".join(part.split()) for part in f"{text.strip()}.".split("\n\n")
        ]
        return separator.join([f"{prose(1, 400)}.", *paragraphs, prose(2, 400)])

    templates = load_bundled_templates(spark)
    rows = templates.collect()
    scanned_df = scan_licenses(
        documents(spark, [embed_in_prose(text) for _, text in rows]), templates
    )
    assert collect_by_doc_id(scanned_df, "licenses") == [
        [{"license": name, "dice": 1.0}] for name, _ in rows
    ]


def test_scan_matches_brute_force_over_all_line_and_sentence_spans(spark):
    rng = random.Random(0)
    vocabulary = re.findall(r"\w+", prose(1, 9))
    templates = {
        f"L{i}": rng.choices(vocabulary, k=rng.randint(3, 25)) for i in range(12)
    }
    templates |= {f"{name}b": [*words[1:], "end"] for name, words in templates.items()}

    def make_segments(words: list[str]) -> list[list[str]]:
        words = rng.choices(vocabulary, k=15) + words + rng.choices(vocabulary, k=15)
        split_points = sorted(rng.choices(range(len(words)), k=12))
        segments = [
            words[start:end] for start, end in pairwise([0, *split_points, len(words)])
        ]
        return [
            segment for segment in segments for _ in range(rng.choice([1, 1, 1, 3]))
        ]

    def find_matches(segments: list[list[str]]) -> list[dict]:
        best_scores, template_bigrams = {}, {
            name: set(pairwise(words)) for name, words in templates.items()
        }
        for start, end in combinations(range(len(segments) + 1), 2):
            bigrams = set(pairwise(chain(*segments[start:end])))
            dice = {
                k: 2 * len(bigrams & v) / (len(bigrams) + len(v))
                for k, v in template_bigrams.items()
            }
            top_score = max(0.8, *dice.values())
            best_scores |= {
                k: max(top_score, best_scores.get(k, 0))
                for k in dice
                if dice[k] == top_score
            }
        return [
            {"license": k, "dice": best_scores[k]}
            for k in sorted(best_scores, key=lambda k: (-best_scores[k], k))
        ]

    cases = [make_segments(words) for words in list(templates.values()) * 5]
    texts = [
        "".join(" ".join(segment) + rng.choice(["\n", ". "]) for segment in case)
        for case in cases
    ]
    rows = [(name, " ".join(words)) for name, words in templates.items()]
    scanned_df = scan_licenses(
        documents(spark, texts), create_small_dataframe(spark, TEMPLATE_SCHEMA, rows)
    )
    expected = list(map(find_matches, cases))
    assert collect_by_doc_id(scanned_df, "licenses") == expected and 30 < sum(
        map(bool, expected)
    ) < len(cases)


def test_detects_full_length_license_in_long_document(spark):
    templates = load_bundled_templates(spark)
    full_licenses = {
        name: text for name, text in templates.collect() if text.count("\n\n") > 24
    }
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0"} <= set(full_licenses)
    texts = [
        f"{prose(1, 9000)}\n\n{text}\n\n{prose(2, 9000)}"
        for text in full_licenses.values()
    ]
    scanned_df = scan_licenses(documents(spark, texts), templates)
    assert collect_by_doc_id(scanned_df, "licenses") == [
        [{"license": name, "dice": 1.0}] for name in full_licenses
    ]


def test_matching_depends_on_wording_not_spelling_or_position(spark):
    cases = {
        "© 2020 Someone. All rights reserved. Released under the MIT licence!": 2,
        f"{prose(1, 30_000)}\nLicensed under CC BY 4.0": 1,
        "Rights were reserved for all, under a license from MIT.": 0,
        "": 0,
        None: 0,
    }
    scanned_df = scan_licenses(
        with_clashing_columns(documents(spark, cases)), load_bundled_templates(spark)
    )
    assert list(map(len, names(scanned_df))) == list(cases.values())
    assert_clashing_columns_kept(scanned_df)


def test_query_detects_license_notices_in_corpus(spark, corpus):
    def build_expected_row(row: dict) -> tuple:
        license_ids = sorted(
            name for notice, name in NOTICES.items() if notice in (row["text"] or "")
        )
        return row["doc_id"], ",".join(license_ids)

    matches_df = license_matches(spark, corpus).select("doc_id", "licenses")
    assert_same_rows(
        matches_df, map(build_expected_row, read_table(corpus, "documents"))
    )
