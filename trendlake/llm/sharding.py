"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of slots.  Each shard takes several slots by hash,
its virtual nodes; a document belongs to the next virtual node clockwise from
the slot of its key.  A shard holds no more than its quota: what overflows
continues clockwise to the next shard with room, so shards end up equal while
documents of shards that aren't full stay where the ring puts them.

Only the number of documents in each slot of the ring reaches the driver, a
table whose size doesn't depend on the data.  All work on rows uses built-in
functions, joins and windows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.running import checkpointed, with_running_total

RING = 4096
CELLS = 64


def virtual_nodes(docs: DataFrame, shards: int, nodes: int) -> dict[int, int]:
    """The shard at each slot of the ring that holds a virtual node.

    A slot taken by an earlier shard passes the node on clockwise, so adding a
    shard never moves the nodes of the others.
    """
    spots = docs.sparkSession.range(shards * nodes).select(
        "id", F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(RING)).alias("slot")
    )
    ring: dict[int, int] = {}
    for row in sorted(spots.collect()):
        slot = row.slot
        while slot in ring:
            slot = (slot + 1) % RING
        ring[slot] = row.id // nodes
    return ring


def place(counts: dict[int, int], ring: dict[int, int], quotas: list[int]) -> list[dict[str, int]]:
    """Runs of documents of a ring slot that go to one shard.

    Each run has the ring ``slot``, the ranks ``first`` to ``last`` (exclusive)
    within it, the ``shard`` and the ``base`` position there.  Documents first
    fill the shard the ring gives them; the rest then moves clockwise.
    """
    nodes = sorted(ring)
    at = {slot: next((k for k, node in enumerate(nodes) if node >= slot), 0) for slot in counts}
    used = [0] * len(quotas)
    runs = []

    def take(slot: int, first: int, shard: int) -> int:
        last = min(counts[slot], first + quotas[shard] - used[shard])
        if last > first:
            runs.append({"slot": slot, "first": first, "last": last, "shard": shard, "base": used[shard]})
            used[shard] += last - first
        return last

    placed = {slot: take(slot, 0, ring[nodes[at[slot]]]) for slot in sorted(counts)}
    for slot, first in placed.items():
        node = at[slot]
        while first < counts[slot]:
            node = (node + 1) % len(nodes)
            first = take(slot, first, ring[nodes[node]])
    return runs


def assign_shards(docs: DataFrame, shards: int = 16, nodes: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its
    checksum, with a null text as empty.  Shards differ by one document at
    most; ``slot`` numbers the documents of a shard from 0 without gaps.  Rows
    without a document id are placed by their text.  Rows that are equal in
    every column still get slots of their own.  Fewer documents than shards
    leave some shards empty.
    """
    if shards * nodes > RING:
        raise ValueError(f"the ring has room for {RING} virtual nodes")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("doc_id"))
    rows = checkpointed(rows.withColumn("ring_slot", F.pmod(key, F.lit(RING))))
    counts = {row.ring_slot: row["count"] for row in rows.groupBy("ring_slot").count().collect()}
    total = sum(counts.values())
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    runs = place(counts, virtual_nodes(docs, shards, nodes), quotas)

    # Rows are numbered by their place in the stored table within equal cells, which also splits repeated keys.
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    cell = F.pmod("place", F.lit(CELLS))
    ranked = with_running_total(rows, "ring_slot", cell, ["place"], F.lit(1).cast("long"))
    schema = "array<struct<slot: long, first: long, last: long, shard: int, base: long>>"
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(runs)), schema)))
    table = table.withColumnRenamed("slot", "run_slot")
    inside = (F.col("total_before") >= F.col("first")) & (F.col("total_before") < F.col("last"))
    return ranked.join(F.broadcast(table), (F.col("ring_slot") == F.col("run_slot")) & inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("total_before") - F.col("first")).alias("slot")
    )
