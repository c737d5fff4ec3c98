"""Small documents that the tests build; all their words are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, size string"


@pytest.fixture(scope="session")
def words():
    """A function from a seed and a length to random words."""
    def made(seed: int, n: int) -> list[str]:
        r = random.Random(seed)
        return ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 7))) for _ in range(n)]

    return made


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from texts, with columns whose names the operations
    use themselves."""
    def table(texts, langs=None, sources=None):
        rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), None, "k", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return table


ODD_TEXTS = [None, "", " \n ", "x", "!!! ???", "word " * 30_000, "same text here", "same text here", "Same Text Here"]


@pytest.fixture(scope="session")
def odd(documents):
    """Null, empty and very long texts, repeats, and a row of nulls."""
    nothing = documents(["x"]).selectExpr(*[f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in COLUMNS.split(", ")])
    return documents(ODD_TEXTS).union(nothing)
