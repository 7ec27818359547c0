"""Choice of the documents that look most like a target corpus, by importance resampling.

Texts are compared by their runs of one word or more, hashed into a fixed
number of buckets.  A bucket's gain tells how much more often it is met in the
target texts; a document's weight is the mean gain of its runs.  Random noise
of a Gumbel distribution turns the highest sums of weight and noise into a
draw without replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.running import checkpointed, with_running_total
from trendlake.llm.words import text_bytes

#: Lower-cases A-Z and turns every other ASCII sign but letters and digits into a space.  Bytes of other characters stay.
SIGNS = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(256))
#: Bytes of a text that are cut into words at once.
PART = 1 << 20


def text_words(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, one part of it after the other."""
    data, start = data.translate(SIGNS), 0
    while start < len(data):
        end = data.find(b" ", start + PART)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def text_features(data: bytes, longest: int, buckets: int) -> tuple[int, Counter]:
    """Words of a text, and how often it has each bucket's runs of up to ``longest`` words.

    A run's checksum continues that of the run without its last word.
    """
    n_words, counts, tail = 0, Counter(), []
    for part in text_words(data):
        words = tail + part
        spaced = [b" " + word for word in words]
        codes = list(map(crc32, words))
        counts.update([code % buckets for code in codes[len(tail) :]])
        for size in range(2, longest + 1):
            codes = list(map(crc32, spaced[size - 1 :], codes))
            # Runs that end in the part before were counted with it.
            counts.update([code % buckets for code in codes[max(len(tail) - size + 1, 0) :]])
        n_words += len(part)
        tail = words[max(len(words) - longest + 1, 0) :]
    return n_words, counts


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for data in text_bytes(batch["text"]):
                total.update(text_features(data, longest, buckets)[1])
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), pa.int64()), "n": pa.array(total.values(), pa.int64())})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {row.bucket: row.n for row in rows.collect()}
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    all_source, all_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [
        math.floor(1000 * math.log((there + 1) * all_source / ((here + 1) * all_target)))
        for here, there in zip(source, target, strict=True)
    ]


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a number of the Gumbel distribution that depends on the id and the seed only, rounded down."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    drawn = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, the likelier the more they resemble ``target``.

    Returns one row per document: ``doc_id``, ``n_features`` (runs of words),
    ``weight``, ``score`` (weight and noise) and ``rank``, which counts from 1
    by falling score, then rising id, and is null for documents not drawn.
    Null and empty texts have no runs and weigh 0; with no target texts all
    gains only even out what is frequent.  Rows that share an id share their
    noise; a null id has a noise of its own and comes first among equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), strict=True):
                n_words, counts = text_features(data, longest, buckets)
                n_features = counts.total()
                weight = sum(gains[bucket] * n for bucket, n in counts.items()) // n_features if n_features else 0
                rows.append((doc_id, n_features, weight, weight + noise(doc_id, seed), int(n_words >= least_words)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            names = ["doc_id", "n_features", "weight", "score", "able"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    schema = "doc_id long, n_features long, weight long, score long, able long"
    scored = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema))
    drawn = percent * scored.where("able = 1").count() // 100
    # Scores are whole numbers within a few ten thousand, so their sums are few, and few documents share one.
    placed = with_running_total(scored, "able", -F.col("score"), ["doc_id", "n_features"], F.lit(1))
    rank = F.when((F.col("able") == 1) & (F.col("total_before") < drawn), F.col("total_before") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
