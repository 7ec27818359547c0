"""Near-duplicate documents by SetSketch registers.

A sketch holds, for each of its registers, the least hash of a document's word
shingles on an exponential scale, rounded down to a whole power of a base and
cut off at both ends.  Such registers merge by maximum, and two documents
agree in a register about as often as their sets overlap.  Bands of registers
propose links, the joint likelihood of two sketches drops the hopeless ones,
and the rest is verified on the full sets.

Documents with equal sets are joined first.  In each bucket of a band all
documents are compared with one of them, the one that shares most buckets:
copies differ least from their common source.  Then every pair that shares a
band but still no group is compared, first by registers and by finer sketches,
so that no link depends on the choice of the one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trendlake.llm.bucket_pairs import likely_members, pairs_between_groups, with_fine_sketches
from trendlake.llm.components import connected_components
from trendlake.llm.running import checkpointed, row_number
from trendlake.llm.words import text_bytes, window_codes, word_codes

BASE = 1.1
REGISTERS = 100
#: Largest share of pairs at exactly the threshold that may have no band in common.
MISSED = 2e-6
_FACTORS = np.random.default_rng(11).integers(1 << 31, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
#: Links whose likeliest overlap is lower than the threshold by this much (over five deviations) are dropped unseen.
MARGIN = 0.2
#: Up to this many pairs of ids are broadcast (16 bytes each) instead of shuffling all texts.
FEW_PAIRS = 500_000


def shingles(data: bytes, size: int) -> np.ndarray:
    """Distinct codes of the windows of ``size`` words, A-Z lower-cased; a shorter text is one window."""
    codes = word_codes(data.lower().split())
    return np.unique(window_codes(codes, min(size, len(codes)))) if len(codes) else np.empty(0, np.uint64)


def sketch(codes: np.ndarray) -> bytes:
    """One byte for each register: higher for a smaller least hash."""
    hashes, least = (codes >> np.uint64(32)).astype(np.uint32), np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    for at in range(0, len(hashes), 1024):
        least = np.minimum(least, (hashes[at : at + 1024, None] * _FACTORS).min(axis=0))
    spaced = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(30 - np.log(spaced) / np.log(BASE), 0, 255).astype(np.uint8).tobytes()


@F.arrow_udf(DoubleType())
def likeliest_overlap(size_a: pa.Array, size_b: pa.Array, registers_a: pa.Array, registers_b: pa.Array) -> pa.Array:
    """The Jaccard similarity under which two sketches are likeliest, given the sizes of their sets."""
    a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in (registers_a, registers_b))
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    size_a, size_b = (c.to_numpy().astype(float)[:, None] for c in (size_a, size_b))
    share = size_a / (size_a + size_b)
    overlap = np.linspace(0, 1, 101)[None] * np.minimum(size_a, size_b) / np.maximum(size_a, size_b)

    def apart(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = apart(share - (1 - share) * overlap), apart((1 - share) - share * overlap)
    same = np.clip(1 - up - down, 1e-9, 1)
    likelihood = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(same)
    return pa.array(np.take_along_axis(overlap, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0])


def document_sketches(docs: DataFrame, size: int, row: str | None = None) -> DataFrame:
    """``row`` (place in the table), ``doc_id``, ``n_shingles``, ``content`` (a digest of the set) and ``registers``."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, registers = [], [], []
            for data in text_bytes(batch["text"]):
                codes = shingles(data, size)
                counts.append(len(codes))
                digests.append(hashlib.blake2b(codes.tobytes(), digest_size=16).digest())
                registers.append(sketch(codes))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())],
                ["row", "doc_id", "n_shingles", "content", "registers"],
            )

    rows = docs.select(row_number(row), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(read, "row long, doc_id long, n_shingles long, content binary, registers binary")


def missed_share(rows: int, percent: int) -> float:
    """How many of the pairs that overlap by ``percent`` share no band of ``rows`` registers."""
    return (1 - (percent / 100) ** rows) ** (REGISTERS // rows)


def band_rows(percent: int) -> int:
    """Registers of a band: as many as find practically all pairs at the threshold, so that few others share one."""
    return max((rows for rows in range(1, 11) if missed_share(rows, percent) <= MISSED), default=1)


def bands(rows: int) -> Column:
    """The keys of all bands of ``rows`` registers, as an array."""
    keys = [F.xxhash64(F.lit(k), F.substring("registers", 1 + k * rows, rows)) for k in range(REGISTERS // rows)]
    return F.array(*keys)


def verified_links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap by ``percent`` or more, compared in full."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes_of = lru_cache(maxsize=64)(lambda data: shingles(data, size))
        for batch in batches:
            linked = []
            for one, other in zip(text_bytes(batch["text_a"]), text_bytes(batch["text_b"]), strict=True):
                sets = codes_of(one), codes_of(other)
                common = len(np.intersect1d(*sets, assume_unique=True))
                linked.append(100 * common >= percent * (len(sets[0]) + len(sets[1]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    text_a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    if pairs.count() <= FEW_PAIRS:
        # The pairs go to the texts, so that only texts of a pair are shuffled.
        joined = text_a.join(F.broadcast(pairs), "a").join(text_b.join(F.broadcast(pairs), "b"), ["a", "b"])
    else:
        joined = pairs.join(text_a, "a").join(text_b, "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def compared_with_one(keys: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of the document of highest ``rank`` with each other one (``id``) of the same ``key``."""
    centres = keys.groupBy("key").agg(F.max_by("id", "rank").alias("centre"), F.count("*").alias("size"))
    pairs = keys.join(centres.where("size > 1"), "key").where("id <> centre")
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def still_apart(members: DataFrame) -> DataFrame:
    """The rows (``key``, ``id``, ``component`` and others) of keys that more than one component shares."""
    split = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return members.join(split.select("key"), "key")


def regrouped(members: DataFrame, merged: DataFrame) -> DataFrame:
    """``members`` with each ``component`` replaced by the one it was ``merged`` into, if any."""
    names = members.columns
    return members.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component")).select(names)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, row: str | None = None) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``size``-word shingles overlap by
    ``percent`` (of the union) or more.  ``component_id`` is the least id that
    links lead to; only that document is kept.  Documents without words are
    linked with nothing, nor are rows without an id, which are always kept.
    ``row`` names a column of stored row numbers, if there is one.
    Ids should be unique: rows that share one are linked if any of their texts is.
    """
    sketches = checkpointed(document_sketches(docs, size, row))
    distinct = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("content", "n_shingles", "registers")
    sets = checkpointed(distinct.agg(F.min("doc_id").alias("id")))

    rows = band_rows(percent)
    keys = sets.select("id", F.explode(bands(rows)).alias("key"))
    sizes = keys.groupBy("key").count().where("count > 1")
    shared = checkpointed(keys.join(sizes, "key"))
    rank = F.shiftleft(F.sum("count"), 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    ranked = shared.join(shared.groupBy("id").agg(rank.alias("rank")), "id")
    stars = checkpointed(compared_with_one(ranked))

    one = sets.select(F.col("id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("registers").alias("registers_a"))
    other = sets.select(F.col("id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("registers").alias("registers_b"))

    def links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        overlap = likeliest_overlap("size_a", "size_b", "registers_a", "registers_b")
        hopeful = pairs.join(one, "a").join(other, "b").where(overlap >= percent / 100 - MARGIN)
        return checkpointed(verified_links(checkpointed(hopeful.select("a", "b")), texts, size, percent))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    groups = connected_components(links(stars, texts)).withColumnRenamed("node", "id")
    involved = stars.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = checkpointed(involved.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component")))

    keyed = sets.select("id", "n_shingles", bands(rows).alias("bands"))
    apart = keyed.join(groups, "id").select("id", "component", F.posexplode("bands").alias("band", "key"))
    apart = checkpointed(likely_members(checkpointed(still_apart(apart)), sets, percent / 100, rows))
    texts = checkpointed(texts.join(apart.select(F.col("id").alias("doc_id")).distinct(), "doc_id"))
    fine = checkpointed(with_fine_sketches(keyed, texts, lambda data: shingles(data, size)))
    # The nearest ones first: they join most of what belongs together, which leaves few pairs to compare in full.
    for nearest in (True, False):
        close = checkpointed(pairs_between_groups(apart, fine, percent / 100, nearest))
        found = checkpointed(verified_links(close, texts, size, percent))
        side_a, side_b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
        between = found.join(side_a, "a").join(side_b, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
        merged = checkpointed(connected_components(between).toDF("component", "merged"))
        groups = checkpointed(regrouped(groups, merged))
        if nearest:
            apart = checkpointed(still_apart(regrouped(apart, merged)))

    members = sets.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    result = sketches.join(members, "content", "left").withColumn("component_id", component)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return result.select("row", "doc_id", "n_shingles", "component_id", kept.alias("kept"))
