"""Exact search for the vectors of highest inner product, by M-trees.

One more coordinate gives all searched vectors the same length; then the
highest inner product is the least distance, and the triangle inequality
applies.  Vectors are dealt to regions by their nearest routing vector, and a
region to as many trees as tasks can hold.  A tree has pages: a centre, a
covering radius, and the distance of everything to the node above it.  Those
stored distances rule out pages and vectors without computing anything.

Every query first searches the tree that it would lie in itself.  What it finds
there bounds the distance, and only trees that may hold something nearer see
the query again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.running import checkpointed

#: Vector components of a tree (as many bytes times eight), and vectors of a page.
TREE_COMPONENTS, PAGE = 8_000_000, 512
#: Fewest and most regions; what is more than a tree can hold is dealt to several trees of a region.
REGIONS = (8, 1024)
#: Distances are computed in floating point; bounds are widened by this part of the greatest length.
SLACK = 1e-6
#: Whole numbers up to this are exact as doubles.
EXACT = 2.0**53


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, each component times ``scale`` rounded down; short ones end with zeros."""
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy().astype(float)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = np.floor(scale * flat)
    return rows


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` from all rows of ``b``."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def scores_of(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products; those beyond the range of a long count as its end."""
    if longest**2 < EXACT:
        return a @ b.T
    ends = np.iinfo(np.int64)
    whole = [np.array([[int(x) for x in row] for row in rows], dtype=object).reshape(rows.shape) for rows in (a, b)]
    return np.clip(whole[0] @ whole[1].T, ends.min, ends.max).astype(np.int64)


def levelled(rows: np.ndarray, longest: float) -> np.ndarray:
    """``rows`` with one more coordinate, which gives each the length ``longest``."""
    return np.column_stack([rows, np.sqrt(np.maximum(longest**2 - (rows * rows).sum(axis=1), 0))])


@dataclass
class Page:
    """Vectors near a centre, with their distances from it and the centre's distance from the root."""

    ids: np.ndarray
    rows: np.ndarray
    from_centre: np.ndarray
    from_root: float


class Tree:
    """An M-tree over the vectors of one task: a root and its pages."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, longest: float):
        level = levelled(rows, longest)
        self.longest, self.root = longest, level[:1]
        self.centres = level[:: PAGE // 2]
        nearest = np.concatenate([distances(part, self.centres).argmin(axis=1) for part in np.array_split(level, len(level) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        self.centres = self.centres[used]
        from_root = distances(self.centres, self.root)[:, 0]
        self.pages = [
            Page(ids[at], rows[at], distances(level[at], centre[None])[:, 0], up)
            for at, centre, up in zip(np.split(order, starts[1:]), self.centres, from_root, strict=True)
        ]
        self.radius = np.array([page.from_centre.max() for page in self.pages])
        self.from_root = from_root

    def search(self, ids: np.ndarray, rows: np.ndarray, least: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``count`` best of each query (row) that score ``least`` or more: query numbers, vector ids and scores.

        Pages are visited best first, each with all queries that it may still serve.
        """
        least, slack = least.copy(), SLACK * self.longest
        queries = np.column_stack([rows, np.zeros(len(rows))])
        squares = (rows * rows).sum(axis=1) + self.longest**2
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64 if self.longest**2 >= EXACT else float))

        def reach(which: np.ndarray | slice) -> np.ndarray:
            return np.sqrt(np.maximum(squares[which] - 2 * least[which], 0)) + slack

        # The distances from the root rule out pages whose centre no query needs to be compared with.
        to_root = distances(queries, self.root)
        able = (np.abs(to_root - self.from_root) - self.radius <= reach(slice(None))[:, None]).any(axis=0)
        pages = np.flatnonzero(able)
        to_centre = distances(queries, self.centres[pages])
        for at in np.argsort((to_centre - self.radius[pages]).min(axis=0)):
            page = self.pages[pages[at]]
            asked = np.flatnonzero(to_centre[:, at] - self.radius[pages[at]] <= reach(slice(None)))
            if not len(asked):
                continue
            near = to_centre[asked, at]
            bound = reach(asked)
            inside = np.flatnonzero((page.from_centre >= (near - bound).min()) & (page.from_centre <= (near + bound).max()))
            scores = scores_of(rows[asked], page.rows[inside], self.longest)
            others = page.ids[inside] != ids[asked][:, None]
            hits = others & (scores >= least[asked][:, None])
            query, vector = np.nonzero(hits)
            joined = [np.concatenate(pair) for pair in zip(best, (asked[query], page.ids[inside][vector], scores[query, vector]), strict=True)]
            best, ends = best_of(*joined, count)
            least[best[0][ends]] = np.maximum(least[best[0][ends]], best[2][ends])
        return best


def best_of(query: np.ndarray, vector: np.ndarray, score: np.ndarray, count: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The ``count`` best rows of each query, ties to the smaller id; and where the last of a full ``count`` is."""
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < count
    return (query[kept], vector[kept], score[kept]), np.flatnonzero(place[kept] == count - 1)


def search_trees(batches: Iterable[pa.RecordBatch], width: int, scale: float, longest: float, count: int) -> Iterator[pa.RecordBatch]:
    """Search queries in trees; a tree's vectors come right before its queries."""
    tile, tree, waiting = None, None, []
    for batch in batches:
        tiles, asks = batch["tile"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(tiles)]):
            if start == end:
                continue
            if tiles[start] != tile:
                tile, tree, waiting = tiles[start], None, []
            part = batch.slice(start, end - start)
            ids, rows = part["vec_id"].to_numpy(), matrix(part["embedding"], width, scale)
            if not asks[start]:
                waiting.append((ids, rows))
                continue
            if waiting:
                tree, waiting = Tree(*map(np.concatenate, zip(*waiting, strict=True)), longest), []
            if tree:
                query, vector, score = tree.search(ids, rows, part["least"].to_numpy(), count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), pa.array(vector), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"]
                )


def most_similar(vectors: DataFrame, is_query: Column, count: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``count`` vectors of highest inner product for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows
    are queries.  Components count as ``scale`` times their value, rounded
    down.  All rows are searched but those of the query's own id; equal scores
    rank by id.  Rows without an id, and vectors that are null or hold a null,
    infinite or undefined component, take no part; shorter vectors count as if
    they ended with zeros.  Query rows that share an id share one list.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.withColumn("asks", F.coalesce(is_query, F.lit(False))).where("vec_id is not null and embedding is not null").where(finite)
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", "asks")
    scaled = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), 2.0))
    width, size, squared = rows.agg(F.max(F.size("embedding")), F.sum(F.size("embedding")), F.max(scaled)).first()
    width, longest = max(width or 0, 1), float(np.sqrt(squared or 0.0)) or 1.0

    regions = min(max(REGIONS[0], (size or 0) // TREE_COMPONENTS + 1), REGIONS[1])
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(regions).select("embedding").collect()
    routing = levelled(matrix(pa.array([row.embedding for row in chosen], pa.list_(pa.float64())), width, scale), longest)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(levelled(matrix(batch["embedding"], width, scale), longest), routing)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))], [*batch.schema.names, "region", "away"]
            )

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = checkpointed(rows.mapInArrow(place, f"vec_id long, embedding {kind}, asks boolean, region long, away double"))
    members = {row.region: row for row in placed.groupBy("region").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    parts = np.array([members[k].n * width // TREE_COMPONENTS + 1 if k in members else 0 for k in range(len(routing))], np.int64)
    radius = np.array([members[k].radius if k in members else 0.0 for k in range(len(routing))])
    first_tile = np.cumsum(parts) - parts

    own = F.element_at(F.array(*map(F.lit, first_tile.tolist() or [0])), (F.col("region") + 1).cast("int"))
    share = F.element_at(F.array(*map(F.lit, parts.tolist() or [1])), (F.col("region") + 1).cast("int"))
    placed = placed.withColumn("tile", own + F.pmod(F.xxhash64("vec_id"), share))
    trees = placed.select("tile", "vec_id", "embedding", F.lit(False).alias("asks"), F.lit(float("-inf")).alias("least"))
    queries = placed.where("asks")

    def found(asked: DataFrame) -> DataFrame:
        dealt = trees.union(asked.select(trees.columns)).repartition("tile").sortWithinPartitions("tile", "asks")
        return dealt.mapInArrow(lambda batches: search_trees(batches, width, scale, longest, count), "query_id long, vec_id long, score long")

    def ranked(results: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = checkpointed(found(queries.withColumn("least", F.lit(float("-inf")))))
    least = ranked(near).where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    bounded = queries.join(least, "vec_id", "left").select("tile", "vec_id", "embedding", "asks", F.coalesce("least", F.lit(float("-inf"))).alias("least"))

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every further tree that may hold something as good as what it has."""
        for batch in batches:
            vectors = matrix(batch["embedding"], width, scale)
            nearest = distances(np.column_stack([vectors, np.zeros(len(vectors))]), routing) - radius
            reach = np.sqrt(np.maximum((vectors * vectors).sum(axis=1) + longest**2 - 2 * batch["least"].to_numpy(), 0)) + SLACK * longest
            searched = batch["tile"].to_numpy()
            for region, start in enumerate(first_tile):
                for tile in range(start, start + parts[region]):
                    able = np.flatnonzero((nearest[:, region] <= reach) & (searched != tile))
                    rest = batch.take(pa.array(able))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(able), tile)), *rest.columns[1:]], batch.schema.names)

    further = bounded.mapInArrow(spread, bounded.schema)
    results = ranked(near.union(found(further)))
    return results.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
