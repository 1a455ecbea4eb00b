"""Approximate nearest neighbours along several shifted Hilbert curves.

A Hilbert curve visits the cells of a grid so that neighbours along the curve are close in
space. Each curve orders all vectors by the cell of their random projection to a few
dimensions, shifted differently every time, because two close vectors can lie far apart on
one curve but rarely on all. Each ordering is cut into blocks of about equal size; a query
visits the blocks within a window around it on every curve, and what it meets there is ranked
by exact distance.

In many dimensions the neighbours of a vector are spread over a fixed share of a curve, not
over a fixed number of places. The window is therefore a share of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from clickpulse.llm.shingles import mix
from clickpulse.llm.staging import map_sorted_groups, read_table, saved
from clickpulse.udf_shipping import ship_by_value

CURVES = 12
PROJECTED_DIMENSIONS = 8
BITS = 7
# Part of all vectors on each side of a query that is compared with it, per curve: on random
# directions in 64 dimensions, the hardest case, this finds over 95 % of the neighbours.
WINDOW_SHARE = 0.06
MIN_WINDOW = 3000
# A window spans several blocks, so that whole blocks overshoot it by little.
BLOCKS_PER_WINDOW = 4
# Vectors of one block at most, about, which one task holds at once.
BLOCK_VECTORS = 25_000
# Vectors of a block that are sampled to find where it ends.
SAMPLES_PER_BLOCK = 250
# Low bits of a position that spread the vectors of one grid cell.
SPREAD_BITS = 7
# Queries compared with a block at once.
QUERY_ROWS = 128


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells (rows of coordinates below ``2 ** bits``).

    Skilling's method (2004): undo the rotations of each level from the top bit down, then
    Gray-decode and interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit = 1 << level
        for i in range(n):
            high = (x[i] & bit) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


class Curves:
    """The positions of vectors on all curves."""

    def __init__(self, dimensions: int, center: np.ndarray, spread: float, curves: int, seed: int):
        random = np.random.default_rng(seed)
        self.center, self.spread = center, max(spread, 1e-300)
        self.projections = random.normal(size=(curves, dimensions, PROJECTED_DIMENSIONS))
        self.shifts = random.uniform(0, 1, size=(curves, PROJECTED_DIMENSIONS))

    def positions(self, vectors: np.ndarray, nodes: np.ndarray):
        """One array per curve."""
        low = (mix(nodes.astype(np.uint64)) & np.uint64((1 << SPREAD_BITS) - 1)).astype(np.int64)
        for projection, shift in zip(self.projections, self.shifts):
            # Four standard deviations around the centre, moved by up to one of them.
            scaled = (vectors - self.center) @ projection / self.spread + 4 + shift
            cells = np.clip(scaled / 9 * (1 << BITS), 0, (1 << BITS) - 1)
            yield (hilbert_index(cells, BITS) << SPREAD_BITS) | low


def _block_ends(nodes: DataFrame, curves: Curves, dimensions: int, blocks: int, step: int) -> list[np.ndarray]:
    """Per curve, the positions that cut it into ``blocks`` parts, from every ``step``-th vector or so."""

    def sample(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1), dimensions).astype(np.float64)
            columns = [pa.array(p) for p in curves.positions(vectors, batch.column(0).to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [f"c{i}" for i in range(len(curves.shifts))]
    some = nodes.where(F.pmod(F.xxhash64("node"), F.lit(step)) == 0).select("node", "embedding")
    table = some.mapInArrow(sample, ", ".join(f"{name} bigint" for name in names)).toArrow()
    shares = np.arange(1, blocks) / blocks
    ordered = [np.sort(table[name].to_numpy()) for name in names]
    return [p[(shares * len(p)).astype(np.int64)] if len(p) else np.empty(0, np.int64) for p in ordered]


def _place_in_blocks(dimensions: int, curves: Curves, ends: list[np.ndarray], reach: int):
    """Arrow function: every vector once per curve, and queries in all blocks within ``reach``."""

    def run(batches):
        for batch in batches:
            vectors = _matrix(batch.column(2), dimensions).astype(np.float64)
            asking = np.flatnonzero(batch.column(1).to_numpy(zero_copy_only=False))
            for curve, positions in enumerate(curves.positions(vectors, batch.column(0).to_numpy())):
                block = np.searchsorted(ends[curve], positions, side="right")
                visits = [(np.arange(len(block)), block, False)]
                for away in range(-reach, reach + 1):
                    visited = block[asking] + away
                    inside = (visited >= 0) & (visited <= len(ends[curve]))
                    visits.append((asking[inside], visited[inside], True))
                for rows, where, asks in visits:
                    if len(rows):
                        part = batch.take(pa.array(rows))
                        own = [np.full(len(rows), curve, np.int32), where.astype(np.int32), np.full(len(rows), asks)]
                        columns = [*map(pa.array, own), part.column(0), part.column(2)]
                        yield pa.RecordBatch.from_arrays(columns, names=["curve", "block", "asks", "node", "embedding"])

    return run


def _search_block(dimensions: int, k: int):
    """Function of one block: the nearest ``k`` of its vectors to each query that visits it."""

    def run(rows: pa.Table) -> pa.RecordBatch | None:
        rows = rows.combine_chunks()
        asks, node = rows["asks"].to_numpy(), rows["node"].to_numpy()
        vectors = _matrix(rows["embedding"].combine_chunks(), dimensions).astype(np.float64)
        queries, query_nodes, vectors, node = vectors[asks], node[asks], vectors[~asks], node[~asks]
        if not len(queries) or not len(vectors):
            return None
        squares, found = (vectors**2).sum(axis=1), []
        for first in range(0, len(queries), QUERY_ROWS):
            some = queries[first : first + QUERY_ROWS]
            own = (some**2).sum(axis=1)[:, None]
            rough = own + squares - 2 * some @ vectors.T
            # The product is off by rounding, so whatever may be among the nearest is measured again.
            last = min(k, len(vectors)) - 1
            limit = np.partition(rough, last, axis=1)[:, last, None] + 1e-12 * (own + squares.max())
            query, other = np.nonzero(~(rough > limit))
            distance = np.sqrt(((vectors[other] - some[query]) ** 2).sum(axis=1))
            order = np.lexsort((node[other], distance, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            order = order[place < k]
            found.append((query_nodes[first + query[order]], node[other[order]], distance[order]))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
        return pa.RecordBatch.from_arrays(columns, names=["query_node", "node", "score"])

    return run


def _center_and_spread(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, float]:
    """Mean vector and root mean squared distance to it, from one row of sums per task."""

    def sums(batches):
        total, squares, rows = np.zeros(dimensions), 0.0, 0
        for batch in batches:
            values = _matrix(batch.column(0), dimensions).astype(np.float64)
            total, squares, rows = total + values.sum(axis=0), squares + (values**2).sum(), rows + len(values)
        yield pa.RecordBatch.from_pydict({"part": [[*total, squares, float(rows)]]})

    parts = vectors.select("embedding").mapInArrow(sums, "part array<double>").select(F.posexplode("part").alias("i", "x"))
    by_place = {row["i"]: row["x"] for row in parts.groupBy("i").agg(F.sum("x").alias("x")).collect()}
    sums_ = np.array([by_place[i] for i in range(dimensions + 2)])
    rows = max(sums_[-1], 1)
    center = sums_[:dimensions] / rows
    return center, float(np.sqrt(max(sums_[-2] / rows - center @ center, 0)))


def nearest_vectors(
    vectors: DataFrame, is_query, k: int = 10, curves: int = CURVES, window: int | None = None, seed: int = 11
) -> DataFrame:
    """The ``k`` nearest found neighbours of the vectors for which the column ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``:
    Euclidean distance in double precision, nearest first, ties to the smaller id. A vector is
    no neighbour of itself. Null and zero vectors, those with null or non-finite components
    and those of another length than most take no part, nor do null ids. Rows that repeat an
    id count once per distinct vector. Equal vectors are searched once, however many there are.
    ``window`` is the number of vectors compared on each side of a query, per curve; without it,
    it grows with the table, so that the share of neighbours found stays the same.
    """
    ship_by_value()
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    # Single-precision vectors stay so on their way between tasks; distances are in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    usable = vectors.select("vec_id", F.col("embedding").cast(kind).alias("embedding"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return usable.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).limit(0)
    dimensions = lengths[0]["n"]
    keyed = usable.where(F.size("embedding") == dimensions).select(
        "*", F.xxhash64("embedding").alias("hash_a"), F.xxhash64(F.lit(1), "embedding").alias("hash_b")
    )
    key = ["hash_a", "hash_b"]
    nodes = saved(
        keyed.groupBy(*key)
        .agg(F.min("vec_id").alias("node"), F.max("is_query").alias("is_query"), F.first("embedding").alias("embedding"))
    )
    center, spread = _center_and_spread(nodes, dimensions)
    total = nodes.count()
    window = window or max(MIN_WINDOW, round(WINDOW_SHARE * total))
    size = min(-(-window // BLOCKS_PER_WINDOW), BLOCK_VECTORS)
    blocks = max(-(-total // size), 1)
    placing = Curves(dimensions, center, spread, curves, seed)
    ends = _block_ends(nodes, placing, dimensions, blocks, max(size // SAMPLES_PER_BLOCK, 1))
    placed = nodes.select("node", "is_query", "embedding").mapInArrow(
        _place_in_blocks(dimensions, placing, ends, -(-window // size)),
        f"curve int, block int, asks boolean, node bigint, embedding {kind}",
    )
    # One more than asked for, as a query's own id is taken out below.
    found = map_sorted_groups(
        placed, ["curve", "block"], _search_block(dimensions, k + 1), "query_node bigint, node bigint, score double"
    ).distinct()
    nearest = Window.partitionBy("query_node").orderBy("score", "node")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")
    # The smallest ids of each distinct vector stand for all its copies.
    copies = Window.partitionBy(*key).orderBy("vec_id")
    ids = keyed.select(*key, "vec_id").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    members = ids.join(nodes.select(*key, "node"), key).select("node", "vec_id")
    queries = keyed.where("is_query").join(nodes.select(*key, F.col("node").alias("query_node")), key)
    queries = queries.select("query_node", F.col("vec_id").alias("query_id")).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.join(members, "node")
        .join(queries, "query_node")
        .where(F.col("vec_id") != F.col("query_id"))
        .select("query_id", "vec_id", "score")
        .distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector of ``embeddings``."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
