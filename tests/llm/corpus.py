"""Small corpora. All texts, addresses, numbers and credentials here are made up for the tests."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "carried",
    "fields",
    "_salt",
    "count",
    "node",
    "host",
    "name",
    "evidence",
    "language",
    "matches",
    "n_words",
    "ids",
    "length",
    "start",
    "shard",
    "held_out",
    "score",
    "verdict",
    "licenses",
    "spans",
    "Fingerprint",
    "a.b",
)

_SYLLABLES = {
    "en": ("th", "er", "ing", "an", "wh", "ly", "ed", "ou", "sh", "ble"),
    "de": ("sch", "ung", "ei", "tz", "ü", "keit", "pf", "ä", "ch", "ß"),
    "es": ("ción", "ñ", "ll", "ado", "rr", "í", "ez", "que", "ó", "ja"),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(num_words: int, seed, language: str = "en") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


BENCHMARK_ITEMS = [
    (7, generate_text(30, "item")),
    (10, "Two words"),
    (10, generate_text(12, "other")),
    (3, None),
    (4, " ... "),
    (5, "ho " * 14),
]

_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "!",
    "Two  words",
    "İstanbul ẞ K café\u00a0 au\u2003 lait \u0085 \u3000 😀😀 中文 e\u0301 \x00 \x1c .\n\n  it's  'll<|endoftext|> , end ",
    "ho " * 40,
    generate_text(60_000, "long"),
    "z" * 70_000,
    generate_text(200, "copy"),
    generate_text(200, "copy"),
    generate_text(200, "copy").upper().replace(" ", "\n"),
    replace_words(generate_text(200, "copy"), 100),
    f"{generate_text(20, 1)} {generate_text(30, 'item').upper().replace(' ', ', ')} {generate_text(20, 2)}",
    f"{generate_text(40, 3)} write to ann.lee@mail.example.org or +1 (555) 010-2030, card 4111 1111 1111 1111 at 192.0.2.7",
    f"{generate_text(40, 4)}\nLicensed under CC BY-NC 4.0. Parts: GNU General Public License, version 3; MIT-license.",
    *(
        generate_text(80, seed, language)
        for seed in range(4)
        for language in _SYLLABLES
    ),
]


def _infer_language(text: str | None) -> str:
    return "de" if "sch" in (text or "") else "es" if "ción" in (text or "") else "en"


# Ids are descending, widely spaced, and include negative values.
UNIQUE_ROWS = [
    (
        (9 - i) * 10**11,
        text,
        _infer_language(text),
        f"src{i % 2}",
        text and len(text) or 0,
    )
    for i, text in enumerate(_EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS = [
    *UNIQUE_ROWS,
    UNIQUE_ROWS[-1],
    (UNIQUE_ROWS[-2][0], generate_text(50, "same id"), None, None, None),
    (None, generate_text(50, "no id"), "en", "src0", 1),
    (None, None, None, None, None),
]


def documents(spark: SparkSession, texts) -> DataFrame:
    return spark.createDataFrame(
        [(i, text, "en", "src", len(text or "")) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
        | {"extras": create_map(lit(1), lit(2))}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def shingles(text: str | None) -> set[tuple]:
    words = spaced_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
