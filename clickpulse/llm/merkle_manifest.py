"""A Merkle manifest of a dataset: one root for all documents, and a short proof for each.

Documents are the leaves of a tree per source, in the order of their ids; the roots of the
sources are the leaves of one more tree. Anyone who holds the root can check a document with
its own proof alone.

Every tree is cut into blocks of consecutive leaves, which single tasks hash. The levels
above are a butterfly exchange: round by round, ``FANOUT`` blocks that differ in one base-3
digit of their number swap the roots of their subtrees, and each hashes the common parent for
itself. After the last round every block knows its whole way up to the root, so nothing has
to travel down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.staging import read_table, saved, saved_table
from clickpulse.udf_shipping import ship_by_value

FANOUT = 3
# Levels that one task hashes at once; a block has up to FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF_TYPE = "array<struct<left: string, right: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: every value with its length before it, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs if the document was changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _levels(nodes: list[str], alone: bool) -> list[list[str]]:
    """Nodes of each level of a block, leaves first, its root last."""
    levels = [nodes]
    while len(levels[-1]) > 1 if alone else len(levels) <= BLOCK_LEVELS:
        levels.append(_parents(levels[-1]))
    return levels


def _block_levels(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    block = block.sort_by("position")
    return block, _levels(block["node"].to_pylist(), block["total"][0].as_py() <= FANOUT**BLOCK_LEVELS)


def _block_root(block: pa.Table) -> pa.Table:
    block, levels = _block_levels(block)
    return block.select(["tree", "block", "total"]).slice(0, 1).append_column("node", pa.array([levels[-1][0]]))


def _add_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """The leaves of a block with the levels inside it and those above it as their proofs."""
    block, levels = _block_levels(block)
    upper = above["proof"][0].as_py()
    proofs = []
    for leaf in range(block.num_rows):
        proof, place = [], leaf
        for level in levels[:-1]:
            first = place - place % FANOUT
            proof.append({"left": "".join(level[first:place]), "right": "".join(level[place + 1 : first + FANOUT])})
            place //= FANOUT
        proofs.append(proof + upper)
    kept = block.drop_columns(["tree", "block", "position", "total", "node"])
    for name in ("subroot", "root"):
        kept = kept.append_column(name, pa.array([above[name][0].as_py()] * block.num_rows, pa.string()))
    return kept.append_column("proof", pa.array(proofs, _PROOF_ARROW))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree``, its ``total`` and their ``block``.

    Rows are sorted in ranges that cut through large trees, and a range's rows follow those of
    the tree's earlier ranges.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
    by_tree = Window.partitionBy("tree")
    parts = ranged.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(by_tree).alias("total"))
    placed = ranged.join(parts, ["tree", "part"]).withColumn("position", F.col("before") + F.col("place") - F.col("first"))
    return placed.withColumn("block", F.floor(F.col("position") / FANOUT**BLOCK_LEVELS)).drop("part", "first", "before", "place")


def _climb(placed: DataFrame) -> DataFrame:
    """For every block the root of its tree and the proof of its own root: ``tree, block, node, proof``."""
    roots = placed.select("tree", "block", "position", "total", "node").groupBy("tree", "block").applyInArrow(
        _block_root, "tree string, block bigint, total bigint, node string"
    )
    roots = saved(roots)
    blocks = F.ceil(F.col("total") / FANOUT**BLOCK_LEVELS)
    most = roots.agg(F.max(blocks)).first()[0] or 1
    rounds = next(r for r in range(64) if FANOUT**r >= most)
    # Numbers up to the next power of the fanout; those without leaves only pass digests on.
    powers = F.array(*(F.lit(FANOUT**r).cast("bigint") for r in range(rounds + 1)))
    width = F.filter(powers, lambda p: p >= F.col("blocks"))[0]
    slots = roots.where("block = 0").select("tree", blocks.alias("blocks"))
    slots = slots.select("tree", width.alias("width"), F.explode(F.sequence(F.lit(0), width - 1)).alias("block"))
    state = slots.join(roots.select("tree", "block", "node"), ["tree", "block"], "left").withColumn("proof", F.array().cast(PROOF_TYPE))
    for r in range(rounds):
        digit = F.floor(F.col("block") / FANOUT**r) % FANOUT
        partners = Window.partitionBy("tree", F.col("block") - digit * FANOUT**r)
        state = state.withColumn("digit", digit).withColumn("swapped", F.sort_array(F.collect_list(F.struct("digit", "node")).over(partners)))
        joined = lambda keep: F.array_join(F.transform(F.filter("swapped", keep), lambda s: s["node"]), "")
        siblings = F.struct(joined(lambda s: s["digit"] < F.col("digit")).alias("left"), joined(lambda s: s["digit"] > F.col("digit")).alias("right"))
        parent = F.when(F.exists("swapped", lambda s: s["node"].isNotNull()), F.sha2(joined(lambda s: s["node"].isNotNull()), 256))
        climbs = F.col("width") > FANOUT**r
        state = state.select(
            "tree",
            "width",
            "block",
            F.when(climbs, parent).otherwise(F.col("node")).alias("node"),
            F.when(climbs, F.concat("proof", F.array(siblings))).otherwise(F.col("proof")).alias("proof"),
        )
    own = roots.select("tree", "block")
    return saved(state.drop("width").join(own, ["tree", "block"], "left_semi"))


def _proved(placed: DataFrame, above: DataFrame) -> DataFrame:
    kept = [f for f in placed.schema.fields if f.name not in ("tree", "block", "position", "total", "node")]
    proof = T._parse_datatype_string(PROOF_TYPE)
    schema = T.StructType([*kept, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", proof)])
    return placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_add_proofs, schema)


def merkle_manifest(rows: DataFrame, tree: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with the ``subroot`` of their tree, the ``root`` of all and the ``proof`` of their ``leaf``.

    ``rows`` has a column ``leaf`` of digests (see :func:`leaf_digest`); its columns ``tree``
    and ``key`` say which tree a row belongs to and where it stands there. Null trees and
    null keys come first; rows with equal keys are ordered by their leaves. A proof holds, from
    the leaf up to the root, the siblings to the left and right of the way. An empty table
    gives an empty one. Columns of any name may come along.
    """
    ship_by_value()
    # A null tree sorts before the empty name, and strings sort by their bytes.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    nodes = rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    placed = _placed(saved_table(nodes), ["key", "node"]).drop("key")
    blocks = _climb(placed)
    trees = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    trees = _placed(trees, ["name"])
    tops = _climb(trees).withColumn("subroot", F.lit("")).withColumnRenamed("node", "root")
    tops = _proved(trees, tops).select(F.col("name").alias("tree"), "root", F.col("proof").alias("upper"))
    above = blocks.join(tops, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("proof", "upper").alias("proof"))
    return _proved(placed, above).select("row.*", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents``, checked against a copy in which every second id lost its line breaks."""
    docs = read_table(spark, data_dir, "documents")
    values = [F.col(c) for c in LEAF_COLUMNS]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select(
        "doc_id", "source", leaf_digest(*values).alias("leaf"), leaf_digest(*values[:-1], received).alias("received_leaf")
    )
    manifest = merkle_manifest(rows).withColumn("folded_root", fold_proof(F.col("received_leaf"), F.col("proof")))
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
