import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    prose,
    read_table,
    with_clashing_columns,
)
from wattvault.llm import bpe
from wattvault.llm.pretokens import make_pattern_selector
from wattvault.llm.queries import load_default_vocabulary, token_round_trip
from wattvault.llm.vocabulary import Merges, Vocabulary
from wattvault.runtime import create_small_dataframe

# Contractions, whitespace and long runs make token boundaries context-dependent.
EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "'re",
    "'ll",
    " ",
    "  ",
    "\n",
    "\n\n",
    "a",
    "the",
    "1",
    "2024",
    "!",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def merges(vocabulary) -> Merges:
    return Merges.of(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return reference_encoder(vocabulary)


def reference_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def edge_case_texts() -> list[str]:
    rng = random.Random(0)
    mixed = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 120)))
        for _ in range(300)
    ]
    runs = [
        f"{prose(1, 9)}{fragment * 150}{prose(2, 30)}"
        for fragment in (" ", "a", "\n", "'s", "7", "😀")
    ]
    return [
        *mixed,
        *runs,
        *(prose(3)[:size] for size in range(30, 70)),
        "<|endoftext|>",
    ]


@given(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_merges_match_tiktoken(vocabulary, merges, library, text):
    (splitter,) = make_pattern_selector(vocabulary.pattern)(pa.array([text]))
    pretokens = pa.array(splitter.findall(text), pa.string())
    assert merges.encode(pretokens).flatten().to_pylist() == library.encode_ordinary(
        text
    )


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(3, 1), (16, 16), (32, 20)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, vocabulary, library, chunk_chars, overlap_chars
):
    texts = edge_case_texts()
    encoded_df = bpe.encode(
        documents(spark, texts),
        vocabulary,
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )
    assert collect_by_doc_id(encoded_df, "ids") == [
        library.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    spark, vocabulary, library
):
    # A contraction is a separate pretoken only after a letter, a digit or whitespace.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    blocks = [code_points[i : i + 8000] for i in range(0, len(code_points), 8000)]
    texts = [
        "".join(f"{chr(code)}'s" for code in block)
        for block in [*blocks, code_points[::7]]
    ]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary)
    pairs = zip(
        collect_by_doc_id(encoded_df, "ids"),
        map(library.encode_ordinary, texts),
        strict=True,
    )
    assert [i for i, (ids, expected) in enumerate(pairs) if ids != expected] == []


def test_ignores_matching_overlaps_with_misaligned_boundaries(spark, vocabulary):
    three_digit_vocab = Vocabulary(vocabulary.tokens, r"\p{N}{1,3}|\P{N}+")
    text = "x" + "1234567" * 40
    encoded_df = bpe.encode(
        documents(spark, [text]), three_digit_vocab, chunk_chars=30, overlap_chars=20
    )
    assert collect_by_doc_id(encoded_df, "ids") == [
        reference_encoder(three_digit_vocab).encode_ordinary(text)
    ]


def test_aligns_every_chunk_boundary_in_prose(spark, vocabulary):
    text = prose(1, 2000)
    chunks_df = bpe._split_into_chunks(
        documents(spark, [text]).withColumnRenamed("doc_id", "kept"), 500, 50
    )
    assert (
        bpe._align_chunk_boundaries(chunks_df, vocabulary.pattern, 500, 50).count()
        >= len(text) // 500
    )


def test_query_matches_tiktoken_and_round_trips_text(spark, corpus, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode_ordinary(text := row["text"] or "")
        parts = " ".join(map(str, ids)), text
        checksums = (hashlib.sha256(part.encode()).hexdigest() for part in parts)
        return row["doc_id"], len(ids), *checksums

    rows = read_table(corpus, "documents")
    assert_same_rows(token_round_trip(spark, corpus), map(build_expected_row, rows))


def test_passthrough_columns_allow_any_name(spark, vocabulary, library):
    docs = with_clashing_columns(documents(spark, [prose(1)]))
    keep = ["offset", "document", "a.b", "text"]
    encoded_df = bpe.encode(
        docs, vocabulary, keep=keep, chunk_chars=100, overlap_chars=40
    )
    assert_same_rows(
        encoded_df, [(*keep[:3], prose(1), library.encode_ordinary(prose(1)))]
    )


def test_decode_returns_raw_bytes_for_partial_character(spark, vocabulary, library):
    ids = library.encode_ordinary("😀")
    columns = {"doc_id": "long", "ids": "array<int>"}
    df = create_small_dataframe(spark, columns, enumerate([ids[:1], [], None]))
    decoded = collect_by_doc_id(bpe.decode(df, vocabulary), "decoded")
    assert decoded == [library.decode_bytes(ids[:1]), b"", b""] and len(decoded[0]) < 4


def test_decode_raises_on_unknown_token_id(spark, vocabulary):
    with pytest.raises(PythonException, match="out of bounds"):
        bpe.decode(
            create_small_dataframe(spark, {"ids": "array<int>"}, [([10**6],)]),
            vocabulary,
        ).collect()
