"""Small corpora that cover edge cases for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key _key _found _fields row size id owner part place rank shard block component a.b".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_text(
    seed, num_words: int, stop_words: str = "the of and to in is that it"
) -> str:
    """Generate lines of random words, about a third of which are stop words."""
    rng = random.Random(str(seed))
    stop_word_list = stop_words.split()

    def generate_word() -> str:
        return (
            rng.choice(stop_word_list)
            if rng.random() < 0.35
            else "".join(rng.choices("aeilnorst", k=rng.randint(4, 11)))
        )

    return "".join(
        generate_word() + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


LEAKED_TEXT = generate_text("leak", 30)

EDGE_CASE_DOCUMENTS = [
    (1, None, None),
    (2, "", "en"),
    (3, " \t\n\x0b\x0c\r\n", "en"),
    (4, "Word", "en"),
    (5, " word\n", None),
    (6, generate_text(6, 120), "en"),
    (6, generate_text(6, 120), "en"),
    (6, generate_text(7, 90) + "\n  A Line That Is Shared\r", "en"),
    (7, generate_text(6, 120).replace(" ", "  ") + " tail", None),
    (
        -8,
        f"a line that is shared\n{generate_text(8, 80)}\na line that is shared\nshort\nshort",
        "en",
    ),
    (None, f"{generate_text(9, 70)}\nA line that is shared\nshort", "en"),
    (None, generate_text(10, 70), "xx"),
    (None, None, None),
    (
        11,
        "ÉCOLE École école İ ſ é 😀😀 a b c\x85d\x1ce \x00 ~ <|endoftext|> it's 12",
        "fr",
    ),
    (12, "again " * 200, "en"),
    (13, "x" * 70_000, "en"),
    (14, f"{generate_text(14, 40)} {LEAKED_TEXT} {generate_text(15, 40)}", "en"),
    (
        2**62 + 1,
        f"{generate_text(16, 170_000)} {' '.join(words(generate_text(10, 70))[5:45])}",
        "en",
    ),
]

ARTICLE_HTML = f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{generate_text(1, 200)}</p></article>"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://example.org/a b\r\nWARC-Type: x", ""),
    (3, "http://example.org/é", "é" * 500),
    (4, "http://example.org/4", "é" * 500),
    (5, "http://example.org/5", "x" * 999),
    (6, "http://example.org/6", "x" * 999),
    (9, "http://example.org/9", ARTICLE_HTML),
    (9, "http://example.org/9", ARTICLE_HTML),
    (7, None, ARTICLE_HTML),
    (None, "http://example.org/none", ARTICLE_HTML),
    (10, "http://example.org/10", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (
        11,
        "http://example.org/11",
        "<article>" + "".join(f"<p>{generate_text(n, 60)}" for n in range(3000)),
    ),
]


def documents(spark, texts: list[str | None], lang: str = "en"):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(
        spark,
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(df) -> None:
    assert df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).distinct().collect() == [tuple(CONFLICTING_COLUMN_NAMES)]


def write_corpus(folder, docs=(), pages=(), items=()) -> str:
    tables = [
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("pages", pages, PAGES_SCHEMA),
        ("benchmark", items, BENCHMARK_SCHEMA),
    ]
    for table_name, rows, schema in tables:
        table = make_arrow_table(list(rows), schema)
        for extra_column in [
            *CONFLICTING_COLUMN_NAMES,
            "kept",
            "n_words",
            "n_lines",
            "contaminated",
            "is_first",
            "offset",
            "length",
        ]:
            table = table.append_column(
                extra_column, pa.array([extra_column] * len(table), pa.string())
            )
        pq.write_table(table, f"{folder}/{table_name}.parquet")
    return str(folder)


def stored(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def query_corpus(corpus_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.register(
                table_name, pq.read_table(f"{corpus_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).fetchall()
