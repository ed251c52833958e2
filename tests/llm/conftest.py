"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"
WORDS = ("river", "stone", "lamp", "cloud", "paper", "violet", "engine", "harbor", "maple", "copper", "silent", "window",
         "garden", "pocket", "winter", "signal", "button", "meadow", "rocket", "candle", "mirror", "shadow", "ticket")


def sentence(seed: int, words: int) -> str:
    """Made-up text; each seed gives its own order of words."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i) % len(WORDS)] + str((seed * i) % 11) for i in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    texts = [sentence(i, 60 + i) for i in range(12)]
    texts += [texts[0], texts[0].replace(" ", "\n\t ", 1), texts[1] + " once more", "", None, "   ", "one", "one two",
              sentence(3, 20_000), "line\nline\nline\n\nother", "café 日本語 it's 'll ''   x", texts[2][:300]]
    # The last column's name clashes with one that operators use inside.
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"src{i % 3}", None, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
