"""Near-duplicate documents: circulant MinHash candidates, confirmed by exact Jaccard.

Circulant MinHash (Li and Li, 2022) needs two permutations instead of one per signature
coordinate. The first scatters a shingle to a place in a table; the second is the table
itself, a random permutation, and coordinate ``k`` reads it ``k`` places further on. All
coordinates of a shingle are therefore one contiguous stretch of the table, and a
document's signature is the minimum of its shingles' stretches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.shingles import WordHasher, mix, shingle_sets, text_slices
from clickpulse.llm.staging import map_sorted_groups, read_table, saved
from clickpulse.udf_shipping import ship_by_value

# Places of the permutation table, a power of two.
TABLE_BITS = 22
# Texts are read in slices of about this many bytes, as each shingle takes all coordinates.
SKETCHED_BYTES = 1 << 16
# Signature coordinates per band.
BAND_ROWS = 5
# Largest accepted chance that a pair exactly at the threshold shares no band.
MISS_CHANCE = 1e-6
# Bands compared first; most groups are complete after them, and later bands skip those.
FIRST_BANDS = 4
# A bucket with more documents or shingles is compared in blocks, two at a time.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 21


def band_count(percent: int, rows: int = BAND_ROWS, miss: float = MISS_CHANCE) -> int:
    """Bands needed so that a pair with Jaccard ``percent`` / 100 is missed with chance ``miss``."""
    share = (percent / 100) ** rows
    return 1 if share >= 1 else math.ceil(math.log(miss) / math.log(1 - share))


class CirculantSketcher:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int = BAND_ROWS, seed: int = 7):
        self.bands, self.rows = bands, rows
        coordinates = bands * rows
        # Shuffled in place, as every worker holds a table.
        table = np.arange((1 << TABLE_BITS) + coordinates, dtype=np.uint32)
        np.random.default_rng(seed).shuffle(table[: 1 << TABLE_BITS])
        table[1 << TABLE_BITS :] = table[:coordinates]
        self.stretches = np.lib.stride_tricks.sliding_window_view(table, coordinates)

    def signatures(self, shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One row of coordinates per non-empty set; ``first`` holds the sets' starts."""
        places = (mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        return np.minimum.reduceat(self.stretches[places], first, axis=0)

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """A 64-bit hash per set and band; equal only for equal coordinates of the same band."""
        grouped = signatures.reshape(len(signatures), self.bands, self.rows).astype(np.uint64)
        out = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), grouped.shape[:2]).copy()
        for r in range(self.rows):
            out = mix(out * np.uint64(0x100000001B3) + grouped[:, :, r])
        return out


def _sketch(width: int, bands: int):
    """Arrow function: id and text to set size, 128-bit set fingerprint and band hashes."""

    def run(batches):
        hasher, sketcher = WordHasher(), CirculantSketcher(bands)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SKETCHED_BYTES):
                shingles, first = shingle_sets(*hasher.words(data, offsets), width)
                counts = np.diff(first)
                full = counts > 0
                hashes = np.zeros((len(counts), bands), np.uint64)
                prints = np.zeros((2, len(counts)), np.uint64)
                if full.any():
                    starts = first[:-1][full]
                    hashes[full] = sketcher.band_hashes(sketcher.signatures(shingles, starts))
                    for i, salt in enumerate((0x2545F4914F6CDD1D, 0xDA942042E4DD58B5)):
                        prints[i, full] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts)
                lists = pa.ListArray.from_arrays(
                    np.arange(len(counts) + 1, dtype=np.int32) * bands, pa.array(hashes.ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, len(counts)) for i in (0, 2)), pa.array(counts), *(pa.array(p.view(np.int64)) for p in prints), lists],
                    names=["id", "row_hash", "n_shingles", "print_a", "print_b", "bands"],
                )

    return run


def _shingles_of(width: int):
    """Arrow function: the sorted shingle set of each text whose fingerprint is the wanted one."""

    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            wanted = batch.column(2).to_numpy()
            for row, data, offsets in text_slices(batch.column(1), SKETCHED_BYTES):
                shingles, first = shingle_sets(*hasher.words(data, offsets), width)
                keep, lists = [], []
                for i in range(len(first) - 1):
                    own = shingles[first[i] : first[i + 1]]
                    if np.add.reduce(mix(own ^ np.uint64(0x2545F4914F6CDD1D))).view(np.int64) == wanted[row + i]:
                        keep.append(row + i)
                        lists.append(own.view(np.int64))
                if keep:
                    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(keep)), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(lists)))],
                        names=["node", "shingles"],
                    )

    return run


def _exact_links(percent: int):
    """Function of one block of documents: edges that connect all documents linked in it."""

    def run(block: pa.Table) -> pa.RecordBatch | None:
        block = block.combine_chunks()
        nodes, rows = np.unique(block["node"].to_numpy(), return_index=True)
        if len(nodes) < 2:
            return None
        labels = block["component"].to_numpy()[rows]
        sets = block["shingles"].combine_chunks().take(pa.array(rows))
        values = sets.flatten().to_numpy()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(nodes)), sizes)
        _, column, uses = np.unique(values, return_inverse=True, return_counts=True)
        shared = uses[column] > 1
        owner, column = owner[shared], column[shared]
        _, column = np.unique(column, return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(nodes), len(nodes)))
        width = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            start, end = np.searchsorted(column, [low, low + width])
            member = np.zeros((len(nodes), width), np.float32)
            member[owner[start:end], column[start:end] - low] = 1
            common += member @ member.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        linked |= labels[:, None] == labels[None, :]
        place = np.arange(len(nodes))
        while True:
            lower = np.where(linked, place[None, :], len(nodes)).min(axis=1)
            lower = np.minimum(lower, lower[lower])
            if (lower == place).all():
                break
            place = lower
        joined = place != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[place[joined]])], names=["a", "b"])

    return run


def _compare_buckets(buckets: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a bucket and are not yet in one component."""
    members = buckets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (
        members.groupBy("bucket")
        .agg(
            F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        .where(F.col("low") < F.col("high"))
        .select("bucket", F.ceil("blocks").cast("int").alias("blocks"))
    )
    # A bucket of several blocks is compared block against block, each pair in its own group.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(open_buckets, "bucket").withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "bucket", "node", "component", F.least("own", "other").alias("left_block"), F.greatest("own", "other").alias("right_block")
    )
    return map_sorted_groups(
        placed.join(sets, "node"), ["bucket", "left_block", "right_block"], _exact_links(percent), "a bigint, b bigint"
    )


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_hash"))


def _grouped_rows(source: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows of ``id`` and ``text`` with ``n_shingles``, ``component`` (null without shingles) and ``component_id``."""
    ship_by_value()
    bands = band_count(percent)
    rows = saved(
        source.mapInArrow(_sketch(width, bands), "id bigint, row_hash bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>")
    )
    nodes = saved(
        rows.where("n_shingles > 0")
        .groupBy("print_a", "print_b")
        .agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    entries = nodes.select("node", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    crowded = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1").select("bucket")
    entries = saved(entries.join(crowded, "bucket"))
    wanted = entries.select("node").distinct().join(nodes.select("node", "id", "print_a"), "node")
    texts = source.join(wanted, source["id"].eqNullSafe(wanted["id"])).select("node", "text", "print_a")
    sets = saved(texts.mapInArrow(_shingles_of(width), "node bigint, shingles array<bigint>"))
    labels = nodes.select("node", F.col("node").alias("component")).limit(0)
    links = None
    for first, last in ((0, FIRST_BANDS), (FIRST_BANDS, bands)):
        if first < last:
            found = _compare_buckets(
                entries.where(F.col("band").between(first, last - 1)).select("bucket", "node", "n_shingles"), labels, sets, percent
            )
            links = found if links is None else links.unionByName(found)
            labels = connected_components(links)
            links = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
    grouped = nodes.join(labels, "node", "left").select("print_a", "print_b", "id", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    by_set = grouped.join(smallest, "component").select("print_a", "print_b", "component", "component_id")
    # Rows without shingles have no fingerprint and join nothing.
    own = F.when(F.col("n_shingles") > 0, F.col("print_a")).alias("print_a")
    joined = rows.select("id", "row_hash", "n_shingles", own, "print_b").join(by_set, ["print_a", "print_b"], "left")
    return joined.select(
        "id", "row_hash", "n_shingles", "component", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have Jaccard ``percent`` / 100 or more.

    Returns one row per input row: ``id_col``, ``n_shingles`` (set size), ``component_id``
    (the smallest id reachable over links) and ``kept`` (the id is the component's smallest).

    Texts of fewer than ``width`` words count as one shingle. Null and empty texts have no
    shingles and are linked with nothing. Rows with equal sets are one node of the graph, so
    thousands of copies cost as much as one. Rows that share an id are separate documents.
    Null ids count only where a group has no other: its ``component_id`` is then null, and
    its rows are kept.
    """
    source = _source(docs, id_col, text_col)
    grouped = _grouped_rows(source, width, percent)
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Documents without words are all kept. Of equal rows one stays.
    """
    rows = _grouped_rows(_source(docs, "doc_id", "text"), width, percent).where(F.col("id").eqNullSafe(F.col("component_id")))
    # One row per component; rows without words have none and stand for themselves.
    alone = F.isnull("component").alias("alone")
    kept = rows.groupBy(F.coalesce("component", "row_hash"), alone).agg(F.min("row_hash").alias("row_hash"))
    # The whole row travels in one column, so its names cannot clash with the hash.
    hashed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("doc_id", "text").alias("row_hash"))
    return hashed.join(kept, "row_hash", "left_semi").dropDuplicates(["row_hash"]).select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on three-word shingles, Jaccard 0.85 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"), width=3, percent=85)
