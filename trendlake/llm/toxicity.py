"""Toxicity scores from the maximum-scoring segments of a text.

Tokens score their log-odds of toxic against clean documents, smoothed by a
Dirichlet prior from the whole corpus.  A linear scan finds every segment whose
score cannot be raised by making it longer or shorter.  As scores are
log-likelihood ratios, chance produces about n * exp(-s) segments of score s or
more in a clean text of n tokens; a document's evidence is what its segments
score beyond that, turned into a probability on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import text_bytes

_MARKS = bytes(k for k in range(128) if not chr(k).isalnum())
#: Lower-cases A-Z and turns ASCII marks into spaces.
PLAIN = bytes.maketrans(_MARKS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_MARKS) + b"abcdefghijklmnopqrstuvwxyz")
PRIOR_TOKENS = 1000.0
MIN_COUNT = 5
MIN_SCORE = 1.0


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned: one in five, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first token, last token, score), in linear time.

    ``hits`` are the positions and scores of the tokens with a positive score;
    every other token scores ``-gap``.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, next to compare
    total, last = 0.0, -1
    for at, score in hits:
        before = total - gap * (at - last - 1)
        total, last, first = before + score, at, at
        other = len(found) - 1
        while True:
            while other >= 0 and found[other][2] >= before:
                other = found[other][4]
            if other < 0 or found[other][3] >= total:
                break
            first, _, before, _, after = found[other]
            del found[other:]
            other = after
        found.append((first, at, before, total, other))
    return [(first, end, high - low) for first, end, low, high, _ in found]


def evidence(hits: list[tuple[int, float]], tokens: int, gap: float) -> float:
    """What the segments of a text of ``tokens`` tokens score beyond chance, in all."""
    return sum(max(0.0, score - log(tokens)) for _, _, score in segments(hits, gap)) if hits else 0.0


def count_words(docs: DataFrame, only: frozenset[bytes] | None = None) -> DataFrame:
    """``word``, and its occurrences in toxic, in clean and in all documents; the word '' counts all tokens.

    ``docs`` has ``text`` and ``label`` (1: toxic, 0: clean, null: unknown).
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_label: dict[int | None, Counter[bytes]] = {1: Counter(), 0: Counter(), None: Counter()}
            for data, label in zip(text_bytes(batch["text"]), batch["label"].to_pylist(), strict=True):
                words = data.translate(PLAIN).split()
                by_label[label][b""] += len(words)
                by_label[label].update(words if only is None else filter(only.__contains__, words))
            words = list(set().union(*by_label.values()))
            columns = [[counts[word] for word in words] for counts in by_label.values()]
            columns[2] = list(map(sum, zip(*columns, strict=True)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array(column, pa.int64()) for column in columns)],
                ["word", "toxic", "clean", "everywhere"],
            )

    counts = docs.select("text", "label").mapInArrow(count, "word binary, toxic long, clean long, everywhere long")
    return counts.groupBy("word").agg(*[F.sum(name).alias(name) for name in ("toxic", "clean", "everywhere")])


def training_sample(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` toxic and as many clean labelled documents, chosen by hash, none of them held out."""
    known = labels.select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("label"))
    known = known.where(F.col("_labelled").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("_labelled")))
    order = [F.xxhash64("_labelled"), F.col("_labelled")]
    parts = [known.where(F.col("label") == label).orderBy(*order).limit(sample) for label in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_labelled")).select("text", "label")


def learn_scores(docs: DataFrame, training: DataFrame) -> tuple[dict[bytes, float], float]:
    """Scores of the words that speak for toxicity, and the loss for any other token.

    Every word that is frequent enough takes part; the bounded training sample bounds their number.
    """
    counts = count_words(training)
    frequent = counts.where((F.col("toxic") >= MIN_COUNT) & (F.octet_length("word") > 0))
    chosen = frequent.orderBy("word").collect()
    totals = counts.where(F.octet_length("word") == 0).collect()
    if not chosen or not totals or not totals[0].clean:
        return {}, 0.0
    whole = count_words(docs.select("text", F.lit(None).cast("int").alias("label")), frozenset(bytes(row.word) for row in chosen))
    everywhere = {bytes(row.word): row.everywhere for row in whole.collect()}
    toxic, clean = totals[0].toxic + PRIOR_TOKENS, totals[0].clean + PRIOR_TOKENS
    scores, shares = {}, [0.0, 0.0]
    for row in chosen:
        prior = PRIOR_TOKENS * everywhere[bytes(row.word)] / everywhere[b""]
        share = (row.toxic + prior) / toxic, (row.clean + prior) / clean
        if log(share[0] / share[1]) >= MIN_SCORE:
            scores[bytes(row.word)] = log(share[0] / share[1])
            shares = [shares[0] + share[0], shares[1] + share[1]]
    return scores, -log((1 - shares[0]) / (1 - shares[1])) if scores else 0.0


def measure(docs: DataFrame, extra: str, kind: str, scores: dict[bytes, float], gap: float) -> DataFrame:
    """``extra`` (a column of that ``kind``) and the evidence of each text."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in text_bytes(batch["text"]):
                words = data.translate(PLAIN).split()
                hits = [] if scores.keys().isdisjoint(words) else [(k, scores[w]) for k, w in enumerate(words) if w in scores]
                found.append(evidence(hits, len(words), gap))
            yield pa.RecordBatch.from_arrays([batch[extra], pa.array(found, pa.float64())], [extra, "evidence"])

    return docs.select(F.col(extra).cast(kind), "text").mapInArrow(read, f"{extra} {kind}, evidence double")


def fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve over the logarithm of the evidence."""
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1)
    weights = np.zeros(2)
    for _ in range(25):
        guess = 1 / (1 + np.exp(-x @ weights))
        bend = (x * (guess * (1 - guess))[:, None]).T @ x + 0.01 * np.eye(2)
        weights -= np.clip(np.linalg.solve(bend, x.T @ (guess - label) + 0.01 * weights), -2, 2)
    return float(weights[0]), max(0.0, float(weights[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Words and curve are learned from at most ``sample`` toxic and ``sample``
    clean labelled documents that aren't held out; word frequencies come from
    all documents.  Null and empty texts have no evidence and get the score of such documents, as
    does every document if no label was given.
    """
    training = training_sample(docs, labels, sample)
    scores, gap = learn_scores(docs, training)
    known = measure(training, "label", "int", scores, gap).toPandas()
    base, slope = fit_curve(known["evidence"].to_numpy(), known["label"].to_numpy()) if len(known) else (-4.0, 1.0)
    score = 1 / (1 + F.exp(-(F.lit(base) + slope * F.log1p("evidence"))))
    rows = measure(docs, "doc_id", "long", scores, gap).withColumn("score", score)
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
