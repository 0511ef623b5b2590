"""Small documents with odd rows: nulls, empty texts, ties, repeats and clashing column names."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, size string, copies string, mark string, part string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from ``(id, text, source)``; the extra columns clash with names the operations use."""
    def make(rows):
        return spark.createDataFrame([(i, t, s, "x", "x", "x", "x", "x") for i, t, s in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    # Invented texts.
    words = [f"w{i % 97}x{i % 89}" for i in range(30_000)]
    return make_docs([
        (1, None, None), (2, "", "a"), (3, " \t\n", "a"), (4, "one", "b"), (5, "one two", None), (6, "one\ttwo", "b"),
        (7, " ".join(words), "a"), (8, " ".join(words[:200]), "é"), (9, " ".join(words[:200]) + " end", "é"),
        (10, "one two", "b"), (10, "one two", "b"), (11, "Ünïcode 🙂 x² <|endoftext|>  two  spaces", "c"), (None, "no id", "a")])


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
