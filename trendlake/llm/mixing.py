"""Mixing of sources to target weights, in blocks of a fixed number of words.

The documents of a source form one stream of words, cut into numbered blocks.
Every output shard draws its number of blocks from each source at random, such
that the draws add up to the sources' targets.  The slots of a source are then
mapped to its blocks by a pseudorandom permutation, a new one for each pass
over the source, and joined with the blocks by number.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trendlake.llm.running import checkpointed, numbered, row_number, with_running_total
from trendlake.llm.words import text_bytes

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
CELLS = 4096
CHUNK = 10_000


def word_counts(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``source`` and ``size`` (words of the text) of each document."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(data.split()) for data in text_bytes(batch["text"])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes], ["row", "doc_id", "source", "size"])

    rows = docs.select(row_number(row), F.col("doc_id").cast("long"), "source", "text")
    return rows.mapInArrow(count, "row long, doc_id long, source string, size long")


def source_targets(sizes: dict[str | None, int], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources share ``share`` times all words by weight.  None gives more than
    ``most`` times its size; what that leaves is shared again by the others.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: WEIGHTS[k % len(WEIGHTS)] for k, source in enumerate(order)}
    left, targets, free = share * sum(sizes.values()), {}, set(order)
    while free:
        unit = left / sum(weight[source] for source in free)
        over = {source for source in free if unit * weight[source] > most * sizes[source]}
        if not over:
            return targets | {source: unit * weight[source] for source in free}
        targets |= {source: float(most * sizes[source]) for source in over}
        left -= sum(targets[source] for source in over)
        free -= over
    return targets


def slot_count(size: int, target: float, block: int) -> int:
    """Blocks to take so that the words taken come nearest to the target; the last block of a source may be short."""
    if not size:
        return 0
    passes = int(target // size)
    blocks = -(-size // block)
    return passes * blocks + min(blocks, round((target - passes * size) / block))


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows): multinomial draws that add up to ``slots``."""
    random, left = np.random.default_rng(seed), slots.copy()
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards - 1):
        size = left.sum() // (shards - shard)
        if size:
            counts[shard] = np.minimum(random.multinomial(size, left / left.sum()), left)
        left -= counts[shard]
    counts[-1] = left
    return counts


@F.arrow_udf(LongType())
def permuted(index: pa.Array, size: pa.Array, seed: pa.Array) -> pa.Array:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1.

    A Feistel network permutes the next larger power of four; results beyond
    ``size`` pass through it again.
    """
    value, size, seed = (column.to_numpy().astype(np.uint64) for column in (index, size, seed))
    half = np.ceil(np.log2(np.maximum(size, 2).astype(float) + 1) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(value))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = value[todo] >> h, value[todo] & m
        for turn in range(4):
            mixed = (right + seed[todo] * np.uint64(4) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & m)
        value[todo] = (left << h) | right
        todo = todo[value[todo] >= size[todo]]
    return pa.array(value.astype(np.int64))


def mix_sources(
    docs: DataFrame, share: float = 1.5, most: int = 2, block: int = 128, shards: int = 64, seed: int = 7, row: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents; returns the documents and the spans that the mix takes from them.

    Documents: ``row`` (place in the table, or the stored numbers of the column
    that ``row`` names), ``doc_id``, ``source``, ``size``,
    ``source_size`` and ``target`` (of the source).  Spans: ``shard``,
    ``slot`` (number of the block among those taken from its source), ``turn``
    (pass over the source), ``row``, and the words ``first`` to ``first +
    length`` of the document.  A document is taken ``most`` times at most.
    Null and empty texts have no words and no spans.  The mix depends on
    document ids, sizes and sources only, so it is the same in every run.
    The number of sources must be small enough for a list on the driver.
    """
    rows = checkpointed(word_counts(docs, row))
    sizes = {row.source: row.size for row in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, share, most)
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    slots = np.array([slot_count(sizes[source], targets[source], block) for source in order], np.int64)
    spark = docs.sparkSession

    def table(records: list[dict], schema: str) -> DataFrame:
        return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>"))))

    sources = [
        {"name": source, "number": k, "source_size": sizes[source], "target": targets[source], "blocks": -(-sizes[source] // block)}
        for k, source in enumerate(order)
    ]
    known = table(sources, "name: string, number: long, source_size: long, target: double, blocks: long")
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cell = F.pmod(F.xxhash64("doc_id", "size"), F.lit(CELLS))
    placed = with_running_total(rows, "number", cell, ["doc_id", "size"], F.col("size"))

    start, end = F.col("total_before"), F.col("total_before") + F.col("size")
    pieces = placed.where("size > 0").select(
        "row", "number", start.alias("start"), end.alias("end"),
        F.explode(F.sequence(F.floor(start / block), F.floor((end - 1) / block))).alias("block"),
    )
    first = F.greatest("start", F.col("block") * block)
    pieces = pieces.select(
        "row", "number", "block", (first - F.col("start")).alias("first"),
        (F.least("end", (F.col("block") + 1) * block) - first).alias("length"),
    )

    counts = draw_counts(slots, shards, seed)
    before = np.cumsum(counts, axis=0) - counts
    draws = [
        {"shard": s, "source_number": k, "from": int(before[s, k]), "count": int(counts[s, k]), "blocks": sources[k]["blocks"]}
        for s, k in zip(*np.nonzero(counts), strict=True)
    ]
    draws = json.loads(json.dumps(draws, default=int))
    plan = table(draws, "shard: int, source_number: long, `from`: long, count: long, blocks: long")
    chunks = plan.withColumn("begin", F.explode(F.expr(f"sequence(0L, count - 1, {CHUNK}L)"))).repartition("shard", "source_number", "begin")
    taken = chunks.withColumn("at", F.explode(F.expr(f"sequence(begin, least(begin + {CHUNK - 1}L, count - 1))")))
    taken = taken.withColumn("slot", F.col("from") + F.col("at")).withColumn("turn", F.floor(F.col("slot") / F.col("blocks")))
    salt = F.col("source_number") * 8 + F.col("turn") + seed * 1000
    taken = taken.select("shard", "source_number", "slot", "turn", permuted(F.col("slot") % F.col("blocks"), "blocks", salt).alias("taken_block"))
    same = (F.col("source_number") == F.col("number")) & (F.col("taken_block") == F.col("block"))
    # Both sides grow with the corpus, which the size estimate of generated rows doesn't show.
    spans = taken.hint("merge").join(pieces, same).select("shard", "slot", "turn", "row", "first", "length")
    return placed.select("row", "doc_id", "source", "size", "source_size", "target"), spans


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The texts that a mix takes, as documents: all columns of ``docs``, one row per document and pass over its source.

    A text is the document's own when all its words are taken; otherwise it
    holds the words taken, with a line break where words are left out.  A
    column ``n_chars`` is brought up to date.  See :func:`mix_sources` for
    the options.
    """
    names = docs.columns
    docs, number = numbered(docs)
    _, spans = mix_sources(docs, row=number, **options)
    cuts = spans.groupBy("row", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "length"))).alias("cuts"))
    # The numbers have done their work once the rows are joined, so the cuts take over their column.
    rows = docs.join(cuts.select(F.col("row").alias(number), F.col("cuts").alias(f"{number}_cuts")), number)
    rows = rows.select(*names, F.col(f"{number}_cuts").alias(number))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [taken_text(data, cuts) for data, cuts in zip(text_bytes(batch["text"]), batch[number].to_pylist(), strict=True)]
            columns = [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    mixed = rows.mapInArrow(cut, docs.select(names).schema)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else mixed


def taken_text(data: bytes, cuts: list[dict[str, int]]) -> str:
    """The words of the cuts (``first``, ``length``, in order) of a text."""
    words, runs, end = data.split(), [], None
    for cut in cuts:
        if cut["first"] != end:
            runs.append([])
        end = cut["first"] + cut["length"]
        runs[-1] += words[cut["first"] : end]
    if len(runs) == 1 and len(runs[0]) == len(words):
        return data.decode(errors="replace")
    return b"\n".join(map(b" ".join, runs)).decode(errors="replace")
