"""Exact deduplication with a cuckoo-filter index over the digests of normalised texts.

Texts are equal when they are identical without their white space.  An index
holds a short tag for each live digest in one of two buckets; a tag that
matches is verified against the full digest stored in the same slot, a new
digest that finds no room makes the table double and refill from the stored
digests, and digests can be removed again.

Each task first combines the copies within its own input partition, so a text
that makes up a third of the corpus reaches the shuffle once per task.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.running import checkpointed, row_number
from trendlake.llm.words import text_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLOTS = 4
MAX_MOVES = 200
BATCH = 20_000


class DigestIndex:
    """A cuckoo filter whose slots also hold the full digest and a value for it."""

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.entries: list[tuple[bytes, object] | None] = [None] * (SLOTS * buckets)
        self.count = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The digest's tag (never 0) and its two buckets; either follows from the other and the tag."""
        tag = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self.mask

    def _slot(self, digest: bytes) -> int:
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.tags[slot] == tag and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        """The value stored for a live digest, or None."""
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot][1]

    def put(self, digest: bytes, value) -> None:
        """Insert the digest, or replace the value of a live one."""
        slot = self._slot(digest)
        if slot >= 0:
            self.entries[slot] = (digest, value)
            return
        homeless = self._insert((digest, value))
        if homeless:
            stored = [*self.items(), homeless]
            buckets = self.mask + 1
            while homeless:
                buckets *= 2
                self._clear(buckets)
                homeless = next(filter(None, map(self._insert, stored)), None)

    def _insert(self, entry: tuple[bytes, object]) -> tuple[bytes, object] | None:
        """Place an entry, moving others to their second bucket; returns the one left without a slot."""
        tag, bucket, second = self._places(entry[0])
        for place in (bucket, second):
            for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                if not self.tags[slot]:
                    self.tags[slot], self.entries[slot] = tag, entry
                    self.count += 1
                    return None
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + (tag + move) % SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(bucket, tag)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.tags[slot]:
                    self.tags[slot], self.entries[slot] = tag, entry
                    self.count += 1
                    return None
        return entry

    def remove(self, digest: bytes) -> bool:
        """Delete a live digest; False if there is none."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.tags[slot], self.entries[slot] = 0, None
        self.count -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self.entries if entry)


def text_digests(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``digest`` (SHA-256 of the text without white space), ``n_points``.

    ``row`` numbers the rows of the table by their place in it.  A null text
    counts as empty; ``n_points`` is the number of code points of the original text.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, doc_id, text = batch.columns
            digests, points = [], []
            for data in text_bytes(text):
                digests.append(hashlib.sha256(data.translate(None, WHITE_SPACE)).digest())
                points.append(len(data.decode(errors="replace")))
            yield pa.RecordBatch.from_arrays(
                [number, doc_id, pa.array(digests, pa.binary()), pa.array(points, pa.int64())],
                ["row", "doc_id", "digest", "n_points"],
            )

    rows = docs.select(row_number(row), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(of, "row long, doc_id long, digest binary, n_points long")


GROUP = "digest binary, copies long, keep_points long, keep_id long, keep_row long"


def combine_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of the partition: the number of copies and the copy that stays.

    The longest text stays, then the smallest document id (null last), then the first row.
    """
    index = DigestIndex()
    for batch in batches:
        for digest, copies, points, doc_id, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rank = (-points, doc_id is None, doc_id or 0, row)
            seen = index.get(digest)
            index.put(digest, (copies + seen[0], min(rank, seen[1])) if seen else (copies, rank))
    found = list(index.items())
    for at in range(0, len(found), BATCH):
        part = found[at : at + BATCH]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([digest for digest, _ in part], pa.binary()),
                pa.array([copies for _, (copies, _) in part], pa.int64()),
                pa.array([-rank[0] for _, (_, rank) in part], pa.int64()),
                pa.array([None if rank[1] else rank[2] for _, (_, rank) in part], pa.int64()),
                pa.array([rank[3] for _, (_, rank) in part], pa.int64()),
            ],
            ["digest", "copies", "keep_points", "keep_id", "keep_row"],
        )


def exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Decide for each document whether it stays: one row per row of ``docs``.

    Columns: ``row`` (see :func:`text_digests`), ``doc_id``, ``digest``,
    ``keep_id`` (the document that stays of this group), ``group_size`` and
    ``kept``.  Exactly one row of each group is kept, also when rows repeat a
    document id.  Null and blank texts form one group.  An empty table gives
    an empty result.
    """
    digests = checkpointed(text_digests(docs, row))
    single = digests.select("digest", F.lit(1).cast("long"), "n_points", "doc_id", "row")
    groups = single.mapInArrow(combine_copies, GROUP).repartition("digest").mapInArrow(combine_copies, GROUP)
    return digests.join(groups, "digest").select(
        "row",
        "doc_id",
        "digest",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
    )


def live_digests(changes: DataFrame) -> DataFrame:
    """The digests that are live after ``changes`` (``digest``, ``change``): ``digest`` and ``copies``.

    A change of 1 adds a copy and -1 deletes one; a digest leaves the index
    with its last copy.  To update a stored index, pass its rows with their
    copies as changes, together with the new ones.  Changes may come in any order;
    deleting more copies than there are leaves none.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            for digest, change in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                copies = (index.get(digest) or 0) + change
                if copies:
                    index.put(digest, copies)
                else:
                    index.remove(digest)
        live = list(index.items())
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in live], pa.binary()), pa.array([n for _, n in live], pa.int64())],
            ["digest", "copies"],
        )

    rows = changes.select("digest", F.col("change").cast("long"))
    schema = "digest binary, copies long"
    # Deletions may lie in another partition than what they delete, so only the last counts say what is live.
    return rows.mapInArrow(apply, schema).repartition("digest").mapInArrow(apply, schema).where("copies > 0")
