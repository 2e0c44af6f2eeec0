"""All credentials here are made up for the tests."""

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_by_doc_id,
    documents,
    prose,
    read_table,
    with_clashing_columns,
    write_corpus,
)
from wattvault.llm import secret_scan
from wattvault.llm.queries import secret_spans
from wattvault.llm.secret_scan import (
    BASE_RULES,
    RULES,
    BlobLedger,
    Rule,
    find_secrets,
    redacted,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HEX = "0123456789abcdef" * 2


@pytest.fixture
def ledger(spark, root) -> BlobLedger:
    return BlobLedger(spark, root)


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_chars) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(REFERENCE_RULES))
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def count_scanned_pairs(ledger: BlobLedger) -> int:
    return ledger.read().select(explode("versions")).count()


def test_query_matches_reference_scan(spark, corpus):
    expected = [
        expected_row(row["doc_id"], row["text"])
        for row in read_table(corpus, "documents")
    ]
    assert_same_rows(secret_spans(spark, corpus), expected)


def test_dense_and_overlapping_spans_match_reference_scan(spark, tmp_path):
    fragments = [
        "token",
        "ApiKey",
        "ſecret",
        "AKIA",
        "A1B2C3",
        HEX[:17],
        ": ",
        *'=" \n😀',
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(500)]
    texts += ["token=secret = abcdefghij", f"token={HEX}", f"{HEX} " * 20_000]
    corpus = write_corpus(tmp_path, {"documents": list(enumerate(texts))})
    assert_same_rows(
        secret_spans(spark, corpus), [expected_row(*row) for row in enumerate(texts)]
    )


def test_only_unseen_pairs_of_blob_and_rule_version_are_scanned(spark, ledger):
    def detect_kinds(texts: list[str], rules) -> list[list[str]]:
        scanned_df = find_secrets(documents(spark, texts), ledger, rules)
        return collect_by_doc_id(
            scanned_df.withColumn("kinds", col("secrets.kind")), "kinds"
        )

    texts = [HEX, HEX, "pin 1234"]
    assert (
        detect_kinds(texts, BASE_RULES)
        == detect_kinds(texts, BASE_RULES)
        == [["hex"], ["hex"], []]
    )
    assert count_scanned_pairs(ledger) == 2 * 3

    texts += [f"new {HEX}"] * 100
    assert (
        detect_kinds(texts, BASE_RULES)[3:] == [["hex"]] * 100
        and count_scanned_pairs(ledger) == 3 * 3
    )

    updated_rules = [
        *BASE_RULES[:2],
        replace(BASE_RULES[2], min_chars=40),
        Rule("pin", r"pin \d+"),
    ]
    assert (
        detect_kinds(texts, updated_rules)[:4] == [[], [], ["pin"], []]
        and count_scanned_pairs(ledger) == 3 * 5
    )


def test_initial_scan_deduplicates_blobs_before_applying_rules(
    spark, ledger, monkeypatch, capsys
):
    def scan_and_explain(*args):
        scanned_df = original_scan(*args)
        scanned_df.explain()
        return scanned_df

    original_scan = secret_scan._scan
    monkeypatch.setattr(secret_scan, "_scan", scan_and_explain)
    ledger.update(documents(spark, [HEX, HEX]), RULES)
    _, rlike_operator, upstream_plan = capsys.readouterr().out.rpartition("RLIKE")
    assert rlike_operator and "Aggregate(key=[blob" in upstream_plan


def test_empty_and_populated_ledgers_use_same_query_plan(
    spark, ledger, monkeypatch, capsys
):
    def scan_and_capture_plan(*args):
        scanned_df = original_scan(*args)
        scanned_df.explain()
        plans.append(
            re.findall(r"\w*(?:Join|Exchange|Aggregate)\b", capsys.readouterr().out)
        )
        return scanned_df

    original_scan, plans = secret_scan._scan, []
    monkeypatch.setattr(secret_scan, "_scan", scan_and_capture_plan)
    find_secrets(documents(spark, [HEX, HEX]), ledger)
    find_secrets(documents(spark, [HEX, f"new {HEX}"]), ledger)
    assert plans[0] == plans[1] and "SortMergeJoin" in plans[0]
    assert plans[0].count("Exchange") == 2 and count_scanned_pairs(ledger) == 2 * len(
        RULES
    )


def test_duplicate_ledger_entries_do_not_duplicate_results(spark, ledger):
    docs_df = with_clashing_columns(documents(spark, [HEX]))
    find_secrets(docs_df, ledger)
    ledger.read().write.mode("append").parquet(ledger.folder)
    scanned_df = find_secrets(docs_df, ledger)
    assert collect_by_doc_id(scanned_df, "secrets") == [
        [{"kind": "hex", "start": 0, "end": 32}]
    ]
    assert_clashing_columns_kept(scanned_df)


def test_redaction_masks_all_secret_kinds_and_preserves_other_text(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    long_text = "😀" + prose(1, 2000)
    cases = {
        f'a token="{HEX}" b': 'a #" b',
        f"{HEX}AKIA{'A' * 12}": "#",
        f"{HEX} 😀 {HEX}": "# 😀 #",
        f"{long_text} {HEX} {long_text} {HEX}.": f"{long_text} # {long_text} #.",
        f"one {private_key} two {private_key[:45]}": "one # two #",
        f"ghp_{'madeup' * 6}, eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9}!": "#, #!",
        "db://someone:madeup@example.org:80/a": "db://#@example.org:80/a",
        "password=short https://a.org:80/a@b": "password=short https://a.org:80/a@b",
        "": "",
        None: None,
    }
    scanned_df = find_secrets(documents(spark, cases), ledger)
    redacted_df = scanned_df.withColumn("text", redacted("text", "secrets", "#"))
    assert collect_by_doc_id(redacted_df, "text") == list(cases.values())
    kinds = {
        span["kind"]
        for spans in collect_by_doc_id(scanned_df, "secrets")
        for span in spans
    }
    assert kinds == {rule.kind for rule in RULES}
