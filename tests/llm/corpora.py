"""Helpers for generating synthetic text and small test corpora."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattvault.functions.columns import quoted
from wattvault.runtime import create_small_dataframe

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
}
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "sch ung ge keit zu ber lich ü ä ß pf ach".split(),
    "fr": "é eau oi que elle ç ment aux è tre vi ier".split(),
}

# Names that collide with the operators' temporary columns or require quoting.
CLASHING_NAMES = (
    "_key _salt _parts _row _chosen _copy address blob bucket chunks count day document group host "
    "ids label match node offset passage pattern second size stop supplier visit words a.b `q`"
).split()


def prose(seed: int, n_words: int = 100, lang: str = "en") -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([".", ",", *[""] * 10]) for word in words)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_small_dataframe(
        spark, {"doc_id": "long", "text": "string"}, enumerate(texts)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column into a list ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each entry in ``CLASHING_NAMES``, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_kept(df: DataFrame) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    distinct_rows = df.select(*map(quoted, CLASHING_NAMES)).distinct().collect()
    assert [list(row) for row in distinct_rows] == [CLASHING_NAMES]


def read_table(corpus_dir: str, name: str) -> list[dict]:
    """Read a corpus table as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def write_corpus(corpus_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all corpus tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, blank, long and repeated texts, and duplicate rows."""
    long_text = "\n".join(prose(100 + line, 300) for line in range(100))
    # These credentials are fake test data.
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "  ",
            "one",
            "ONE",
            "one two three four",
        ),
        *("😀 é́ 漢字 \x00 it's\n\n\nnext  line " * 9, "x" * 70_000, "word " * 40),
        *(
            long_text,
            replace_words(long_text, 5, 9000),
            prose(1),
            prose(1),
            replace_words(prose(1), 50),
        ),
        f"{prose(2)} 😀 password=madeup12345 and AKIA{'A1' * 8}\nAll rights reserved.",
        f"{prose(3, 30)}\n" * 3 + "## $$ <> &|",
        *(prose(seed, 60, lang) for seed in range(10, 20) for lang in _SYLLABLES),
    ]
    langs = ["en"] * (len(texts) - 30) + [*_SYLLABLES] * 10
    rows = [
        (3 * i - 7, text, langs[i], f"site{i % 3}", text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    rows += [rows[0], rows[12], rows[17], rows[-1]]
    rows += [(None, prose(4), None, None, None), (None, prose(1), "en", None, 0)]
    rows += [
        (2**63 - 1, prose(5), "xx", "", -1),
        (rows[20][0], prose(6), "en", "site0", 1),
    ]
    labels = [(row[0], 1, int(i % 5 == 0)) for i, row in enumerate(rows)]
    labels += [(rows[14][0], None, None), (rows[15][0], 0, 1), (10**9, 1, 1)]
    page = (
        f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{prose(7)}</article>"
    )
    pages = [
        (1, "https://a.example.org/en/1#top", page),
        (1, "https://a.example.org/en/1#top", page),
        (2, None, None),
        (3, "", ""),
        (None, "http://b.example.org/", "<<<>>>&#xZZ;&bogus;<p"),
        (
            4,
            "http://www.a.example.org/en/2?q",
            "<article><p>" + long_text.replace("\n", "<p>"),
        ),
    ]
    return {"documents": rows, "labels": labels, "pages": pages}
