"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

#: Columns beyond those the operators need; their names clash with ones used inside the operators.
EXTRA = "row long, kept boolean, key string, size long, target double"


def documents(spark, texts: list[tuple[int | None, str | None]], source=lambda doc_id: "web"):
    """A table of (id, text) rows with a source and further columns that mean nothing."""
    rows = [(i, text, source(i), 7, None, "k", -1, None) for i, text in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, {EXTRA}").repartition(3, "doc_id")


def sentence(random_source: random.Random, length: int, vocabulary: int = 3000) -> str:
    """Invented words in random order."""
    return " ".join(f"w{random_source.randrange(vocabulary)}" for _ in range(length))


#: Null, empty, blank and very short texts, a repeated row and a row without an id.
ODD = [(901, None), (902, ""), (903, " \t\n "), (904, "one"), (905, "one two"), (905, "one two"), (None, "no id here")]
