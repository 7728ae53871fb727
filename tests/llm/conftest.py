"""Small document tables for the operators. All texts, ids and personal data are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "Ünïcödé ²½ 日本語 👩‍👩‍👧 <|endoftext|> end",
    "\x1c\x1d odd\tspaces\r\n _under_score_ I'm we'll",
    "x" * 30_000,
    "word " * 20_000,
    "1" * 20_000,
]


def prose(seed: int, words: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeioulnrst", k=chance.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, repeated rows, a missing id, near copies, and extra columns whose names operators use too."""
    texts = dict(enumerate(ODD_TEXTS))
    texts |= {100 + i: prose(i) for i in range(40)}
    texts |= {200 + i: prose(7, 400) + f" copy {i}" for i in range(30)}
    rows = [(i, text, "en", f"site{i % 13}", len(text or ""), 0.5, "k") for i, text in texts.items()]
    rows += [rows[12], rows[12], (None, prose(99), None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
