"""Removal of passages that repeat an earlier one, by seed and extend.

Seeds are winnowed anchors: of the 16 five-word codes in a window of 20 words
the smallest is its anchor, so equal windows have equal anchors.  Documents are
joined on the anchors they share.  Only there are matches extended both ways,
to all windows around a shared anchor, and each window is traced to the first
document that has it.  Overlapping windows make up the maximal repeats.

No pairs of documents are built: a passage in a third of all documents gives
one row per document, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.running import checkpointed
from trendlake.llm.words import text_bytes, window_codes, word_codes

WINDOW = 20
SEED = 5
LAST = (1 << 63) - 1


def anchors(codes: np.ndarray) -> np.ndarray:
    """The anchor of each window of :data:`WINDOW` words: the least code of the seeds inside."""
    least, width = window_codes(codes, SEED), 1
    while width < WINDOW - SEED + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return least


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _codes(lists: pa.Array) -> Iterator[np.ndarray]:
    for one in lists:
        yield np.empty(0, np.uint64) if one.values is None else one.values.to_numpy().view(np.uint64)


def document_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` and the distinct anchors of each document."""
    for batch in batches:
        found = []
        for data in text_bytes(batch["text"]):
            words = data.split()
            found.append(np.unique(anchors(word_codes(words))) if len(words) >= WINDOW else np.empty(0, np.uint64))
        yield pa.RecordBatch.from_arrays([batch["key"], _lists(found)], ["key", "anchors"])


def extended_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``code`` and ``key`` of the distinct windows of each document whose anchor another document shares."""
    for batch in batches:
        keys, found = batch["key"].to_numpy(), []
        for data, shared in zip(text_bytes(batch["text"]), _codes(batch["shared"]), strict=True):
            codes = word_codes(data.split())
            found.append(np.unique(window_codes(codes, WINDOW)[np.isin(anchors(codes), shared)]))
        codes = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.repeat(keys, list(map(len, found))))], ["code", "key"])


def repeated(words: list[bytes], shared: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a window that starts earlier too.

    ``shared`` are the document's anchors that other documents have, and
    ``first`` the codes of the windows around them that no earlier one has.
    """
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) < WINDOW:
        return covered[:-1] > 0
    codes = word_codes(words)
    windows = window_codes(codes, WINDOW)
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    if len(shared):
        again |= np.isin(anchors(codes), shared) & ~np.isin(windows, first)
    starts = np.flatnonzero(again)
    np.add.at(covered, starts, 1)
    np.subtract.at(covered, starts + WINDOW, 1)
    return np.cumsum(covered)[:-1] > 0


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``repeats`` and ``kept_text``.

    ``repeats`` lists the maximal repeats as ``start`` and ``length`` in words:
    all words covered by a window of 20 words that also starts earlier, in a
    document with a smaller id or before it in the same one.  ``kept_text``
    has the other words, joined by one space.  Texts under 20 words, empty and
    null ones are left whole.  Rows that share an id count as one document,
    and rows without an id as one that comes last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("key")
    texts = docs.select(key, "text")
    seeds = checkpointed(texts.mapInArrow(document_anchors, "key long, anchors array<long>"))
    members = seeds.select("key", F.explode("anchors").alias("anchor"))
    shared = members.groupBy("anchor").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    joined = members.join(shared.select("anchor"), "anchor").groupBy("key").agg(F.collect_list("anchor").alias("shared"))
    joined = checkpointed(joined)

    matched = texts.join(joined, "key")
    windows = matched.select("key", "text", "shared").mapInArrow(extended_windows, "code long, key long")
    origin = windows.groupBy("code").agg(F.min("key").alias("key"))
    first = origin.groupBy("key").agg(F.collect_list("code").alias("first"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, repeats, kept = [], [], []
            for data, *known in zip(text_bytes(batch["text"]), _codes(batch["shared"]), _codes(batch["first"]), strict=True):
                words = data.split()
                gone = repeated(words, *known)
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                counts.append(len(words))
                repeats.append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(b" ".join([word for word, drop in zip(words, gone.tolist(), strict=True) if not drop]) if len(edges) else b" ".join(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(repeats, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "repeats", "kept_text"],
            )

    rows = texts.join(joined, "key", "left").join(first, "key", "left")
    rows = rows.select(F.nullif("key", F.lit(LAST)).alias("doc_id"), "text", "shared", "first")
    return rows.mapInArrow(cut, "doc_id long, n_words long, repeats array<struct<start: long, length: long>>, kept_text string")
