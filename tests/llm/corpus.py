"""Small synthetic test corpora, including edge-case rows."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Names that collide with the operators' own columns, plus two that require quoting.
CONFLICTING_COLUMNS = [
    "_id",
    "row",
    "kept",
    "n_words",
    "size",
    "start",
    "length",
    "lines",
    "runs",
    "level",
    "label",
    "a.b",
    "x y",
]

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñá ßo 語".split()


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (9005, generate_text("repeated", 70), "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", None, "web"),
        (9002, " \t\r\n\x0b\x0c\n", "en", None),
        (
            9003,
            "\n".join(generate_text(f"long {line}", 50) for line in range(400)),
            "de",
            "books",
        ),
        (9004, "Ünï 😀 x  y\x00z  <|endoftext|> it's\u0085 1.5,\r\nİ  ", "fr", "web"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 60), "en", "news"),
        (None, generate_text("no id", 80), None, None),
        (None, None, None, None),
        (-(2**62), "one", "en", "news"),
    ]


def make_document_rows(texts, lang="en", source="web"):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def documents(spark, rows):
    """Create a documents DataFrame with extra columns to test for name collisions."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows):
    """Return the rows as a multiset, converting lists and structs to tuples."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(map(to_hashable, rows if isinstance(rows, list) else rows.collect()))
