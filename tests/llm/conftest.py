"""Small document tables made up for the tests, odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, slot string, removed string"


def made_up_text(rng: random.Random, words: int) -> str:
    """Random syllables in sentences; invented, not any real text."""
    out = []
    for i in range(words):
        word = "".join(rng.choice(["ka", "lo", "mi", "ter", "un", "so", "pé", "dra"]) for _ in range(rng.randint(1, 4)))
        out.append(word + (". " if i % 9 == 8 else " ") + ("\n" if i % 40 == 39 else ""))
    return "".join(out).strip()


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, a long text, one giant word, repeated rows."""
    rng = random.Random(5)
    long_text = made_up_text(rng, 30_000)
    rows = [(i, made_up_text(rng, rng.randint(1, 300)), "en", f"s{i % 3}", 0.5, "x", "y") for i in range(60)]
    rows += [(60, None, None, None, None, None, None), (61, "", "en", "s1", None, None, None), (62, " \n\t ", "en", "s1", 0.0, "", ""),
             (63, long_text, "en", "s2", 0.0, "", ""), (64, "q" * 50_000, "en", "s2", 0.0, "", ""),
             (65, rows[3][1], "de", "s0", 0.0, "", ""), (66, rows[3][1], "de", None, 0.0, "", ""),
             (None, "no id here", None, "s1", None, None, None), (67, "tab\tand\x0bmore odd spaces \x1c here", "en", "s1", 1.0, "a", "b")]
    return [*rows, rows[5], rows[5]]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
