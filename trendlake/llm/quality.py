"""Quality rules: fixed limits, then boosted trees over statistics of the whole text.

More symbols, repeated lines, repeated passages or capitals never make a
document look better to the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.trees import Forest, fit_forest
from trendlake.llm.words import text_bytes, window_codes, word_codes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_marks", "n_digits", "n_distinct_words",
)
#: The model's features: rates of the counts above, and how the verdict may follow each.
MONOTONE = np.array([0, -1, -1, -1, 0, -1, -1, 0, 0])


def _without(data: bytes, signs: bytes) -> int:
    return len(data) - len(data.translate(None, signs))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that the text holds at least twice."""
    codes = window_codes(word_codes(words), WINDOW)
    ordered = np.sort(codes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(codes, again))
    covered = np.zeros(len(words), bool)
    for shift in range(WINDOW):
        covered[starts + shift] = True
    return int(covered.sum())


def text_counts(data: bytes) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        _without(data, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        _without(data, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _without(data, b"!?"),
        _without(data, b"0123456789"),
        len(set(words)),
    )


def rates(counts: np.ndarray) -> np.ndarray:
    """Features in the order of :data:`MONOTONE` from rows of :data:`COUNTS`."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, marks, digits, distinct = np.maximum(counts, 0).T.astype(float)
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack(
        [chars / words, symbols / words, dup_lines / lines, repeats / words, lines / words]
        + [capitals / chars, marks / words, digits / chars, distinct / words],
        axis=1,
    )


def batch_counts(batch: pa.RecordBatch) -> np.ndarray:
    """The :data:`COUNTS` of each text of a batch, one row each."""
    return np.array([text_counts(data) for data in text_bytes(batch["text"])], np.int64).reshape(-1, len(COUNTS))


def with_counts(docs: DataFrame, name: str) -> DataFrame:
    """The long column ``name`` and the counts of each text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(column) for column in batch_counts(batch).T]
            yield pa.RecordBatch.from_arrays([batch[name], *columns], [name, *COUNTS])

    return docs.select(name, "text").mapInArrow(count, ", ".join(f"{column} long" for column in (name, *COUNTS)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """At most ``sample`` labelled documents, chosen by hash, with their ``label``."""
    known = labels.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("long").alias("label"))
    known = known.where("_labelled is not null and label is not null")
    known = known.orderBy(F.xxhash64("_labelled"), "_labelled", "label").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_labelled")).drop("_labelled")


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Forest:
    """Trees fitted to at most ``sample`` labelled documents (``doc_id``, ``quality``: 1 good, 0 bad)."""
    known = with_counts(labelled_sample(docs, labels, "quality", sample), "label").toPandas()
    if known.empty:
        known = pd.DataFrame({name: [0] for name in COUNTS} | {"label": [1]})
    return fit_forest(rates(known[list(COUNTS)].to_numpy()), known["label"].to_numpy(), MONOTONE)


def verdicts(counts: np.ndarray, forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of counts: whether the fixed limits fail, the probability of being good, and whether the text stays."""
    words, repeats = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)
    score = forest.probability(rates(counts))
    return failed, score, ~failed & (score >= 0.5)


def judge_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """One row per document: ``doc_id``, the :data:`COUNTS`, ``base_failed``, ``score`` and ``kept``.

    A document fails the fixed limits with fewer than 10 words, or when more
    than 20 percent of them are repeated.  The others stay if the trees give
    them a probability of at least one half of being good.  A null text has no
    words.  Trees that saw no bad document keep all that pass the limits.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch_counts(batch)
            judged = [pa.array(column) for column in (*counts.T, *verdicts(counts, forest))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *judged], ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNTS)) + ", base_failed boolean, score double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def good_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_quality` keeps."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(verdicts(batch_counts(batch), forest)[2]))

    return docs.mapInArrow(keep, docs.schema)
