"""All close pairs of documents that share a bucket but not a group, in tasks of bounded size.

A bucket is cut into tiles of at most a few thousand documents a side.  In a
tile, all pairs of different groups are compared as arrays, so that only pairs
near the threshold ever become rows.  The registers that made the buckets are
compared first; fine sketches are made and sent only for documents that have a
likely partner by them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import text_bytes

#: Bytes of a fine sketch.  Sets with fewer members than this are compared almost exactly.
BINS = 1024
#: Documents on one side of a tile.
SIDE = 2000


def fine_sketch(codes: np.ndarray) -> bytes:
    """For each of equal ranges of codes a byte of the least one in it, 0 if it has none; ``codes`` are sorted."""
    shift = np.uint64(64 - (BINS - 1).bit_length())
    bins, first = np.unique(codes >> shift, return_index=True)
    sketch = np.zeros(BINS, np.uint8)
    sketch[bins.astype(np.int64)] = 1 + codes[first] % np.uint64(255)
    return sketch.tobytes()


def least_estimate(union: np.ndarray, overlap: float) -> np.ndarray:
    """What fine sketches of two sets with this ``overlap`` show at least, but for five deviations, given the size of their union."""
    used = np.maximum(BINS * -np.expm1(-union / BINS), 1)
    return overlap - 5 * np.sqrt(overlap * (1 - overlap) / used * np.clip(1 - used / union, 0, 1)) - 1 / used


def close_pairs(tile: dict[str, np.ndarray], overlap: float, nearest: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a tile's left side with the rows of its right side that it may overlap with, or only the nearest."""
    right = np.flatnonzero(tile["right"])
    # Documents of the main group come last: they are on the right side only.
    right = right[np.lexsort((tile["id"][right], tile["main"][right]))]
    ids, groups, sizes, bands, fine = (tile[name][right] for name in ("id", "component", "size", "bands", "fine"))
    others = ids[: np.count_nonzero(~tile["main"][right])]
    for row in np.flatnonzero(tile["left"]):
        start = np.searchsorted(others, tile["id"][row], "right")
        size, group, number = tile["size"][row], tile["component"][row], tile["band"][row]
        able = (groups[start:] != group) & (np.minimum(sizes[start:], size) >= overlap * np.maximum(sizes[start:], size))
        # A pair is compared in the first bucket that it shares.
        able &= ~(bands[start:, :number] == tile["bands"][row, :number]).any(axis=1)
        at = start + np.flatnonzero(able)
        if len(at):
            there, here = fine[at], tile["fine"][row]
            empty = np.count_nonzero((there | here) == 0, axis=1)
            same = np.count_nonzero(there == here, axis=1) - empty
            near = same >= least_estimate((sizes[at] + size) / (1 + overlap), overlap) * (BINS - empty)
            if near.any() and nearest:
                yield row, right[at[[np.argmax(same / (BINS - empty))]]]
            elif near.any():
                yield row, right[at[near]]


def whole_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile together, from batches that are sorted by tile."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        starts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(tiles)] if len(tiles) else [0]
        for start, end in zip(starts, starts[1:]):
            if rest and rest[0]["tile"][0].as_py() != tiles[start]:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)


def tiles_of(members: DataFrame) -> DataFrame:
    """``members`` (``key``, ``band``, ``id``, ``component``) once for each ``tile`` they take part in.

    The documents outside a bucket's largest group make the left side, all of
    them the right one: so a bucket costs its size times the number of others.
    """
    groups = members.groupBy("key", "component").count()
    buckets = groups.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("n"), F.max("count").alias("most"))
    buckets = buckets.where("n > most").select(
        F.col("key"), "largest", F.ceil((F.col("n") - F.col("most")) / SIDE).alias("lefts"), F.ceil(F.col("n") / SIDE).alias("rights")
    )
    rows = members.join(buckets, "key").withColumn("main", F.col("component") == F.col("largest"))
    rows = rows.withColumn("own_left", F.pmod(F.xxhash64("id"), "lefts")).withColumn("own_right", F.pmod(F.xxhash64("id"), "rights"))
    as_right = F.transform(F.sequence(F.lit(0).cast("long"), F.col("lefts") - 1), lambda k: F.struct(k.alias("l"), F.col("own_right").alias("r")))
    as_left = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rights") - 1), lambda k: F.struct(F.col("own_left").alias("l"), k.alias("r")))
    rows = rows.withColumn("at", F.explode(F.when(F.col("main"), as_right).otherwise(F.array_union(as_right, as_left))))
    return rows.select(
        F.xxhash64("key", "at.l", "at.r").alias("tile"), "band", "id", "component", "main",
        (~F.col("main") & (F.col("at.l") == F.col("own_left"))).alias("left"), (F.col("at.r") == F.col("own_right")).alias("right"),
    )


def likely_members(members: DataFrame, sets: DataFrame, overlap: float, rows: int) -> DataFrame:
    """The ``members`` of buckets in which another component has a document whose registers agree often enough.

    Two sets agree in a register at least as often as they overlap, so a pair
    that overlaps by ``overlap`` is lost only if it is five deviations below that.
    ``sets`` has ``id``, ``n_shingles`` and ``registers``, of which each band takes ``rows``.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            ids, groups, sizes = (table[name].to_numpy() for name in ("id", "component", "n_shingles"))
            registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(len(table), -1)
            count = registers.shape[1]
            least = count * overlap - 5 * np.sqrt(count * overlap * (1 - overlap))
            right, likely = np.flatnonzero(table["right"].to_numpy()), np.zeros(len(table), bool)
            for row in np.flatnonzero(table["left"].to_numpy()):
                able = (groups[right] != groups[row]) & (ids[right] != ids[row])
                able &= np.minimum(sizes[right], sizes[row]) >= overlap * np.maximum(sizes[right], sizes[row])
                at = right[able]
                same, earlier = registers[at] == registers[row], table["band"][int(row)].as_py()
                # A pair counts in the first bucket that it shares.
                met = same[:, : earlier * rows].reshape(len(at), earlier, rows).all(axis=2).any(axis=1)
                partners = at[(np.count_nonzero(same, axis=1) >= least) & ~met]
                likely[partners] = True
                likely[row] |= len(partners) > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[likely]), table["band"].combine_chunks().filter(pa.array(likely))], ["id", "band"])

    tiles = tiles_of(members).join(sets.select("id", "n_shingles", "registers"), "id")
    found = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "id long, band int")
    return members.join(found.distinct(), ["id", "band"], "left_semi").select(members.columns)


def with_fine_sketches(sets: DataFrame, texts: DataFrame, shingles: Callable[[bytes], np.ndarray]) -> DataFrame:
    """``id``, ``size``, ``bands`` and ``fine`` of the ``sets`` (``id``, ``n_shingles``, ``bands``) that ``texts`` has."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine = [fine_sketch(shingles(data)) for data in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(fine, pa.binary())], ["id", "fine"])

    fine = texts.select(F.col("doc_id").alias("id"), "text").mapInArrow(read, "id long, fine binary")
    return sets.select("id", F.col("n_shingles").alias("size"), "bands").join(fine, "id")


def pairs_between_groups(members: DataFrame, sketches: DataFrame, overlap: float, nearest: bool = False) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents that share a key but no component, and whose sets may overlap by ``overlap``.

    ``members`` has ``key``, ``band`` (its place in the document's ``bands``),
    ``id`` and ``component``; ``sketches`` comes from :func:`with_fine_sketches`.
    With ``nearest``, each document is paired with the nearest one of a tile only.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            tile = {name: table[name].to_numpy() for name in ("band", "id", "component", "main", "left", "right", "size")}
            tile["bands"] = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            tile["fine"] = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint8).reshape(-1, BINS)
            for row, near in close_pairs(tile, overlap, nearest):
                one, other = np.full(len(near), tile["id"][row]), tile["id"][near]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])

    rows = tiles_of(members).join(sketches, "id").repartition("tile").sortWithinPartitions("tile")
    return rows.mapInArrow(compare, "a long, b long").distinct()
