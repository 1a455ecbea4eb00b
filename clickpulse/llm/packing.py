"""Pack documents into training sequences with shortest-pack-first histogram packing.

The packing works on the number of pieces per length, not on pieces, so its cost depends on
the sequence length alone (Krell et al., 2021). Lengths are placed longest first, each into
the shortest packs that have room; whole counts move at once from one packing pattern to the
next. The finished patterns are joined back to the pieces by their rank within a length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.staging import read_table, saved_table
from clickpulse.llm.tokens import default_tokenizer_path, encode_text, load_encoder
from clickpulse.udf_shipping import ship_by_value

MAX_TOKENS = 2048
# Id appended to every document.
END_OF_DOCUMENT = 1
# Pieces ranked by one task at most, about.
RANKED_PIECES = 100_000

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def _cut(tokenizer_path: str, max_tokens: int, with_ids: bool):
    """Arrow function: id and text to pieces of ``max_tokens`` ids and a shorter last one."""

    def run(batches):
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode_text(encoder, text.as_py() or ""), END_OF_DOCUMENT], dtype="<u4")
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start : start + max_tokens]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if with_ids:
                        pieces.append(piece)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 5)]
            if with_ids:
                ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                ids = np.concatenate(pieces).astype(np.int32) if pieces else np.empty(0, np.int32)
                columns.append(pa.ListArray.from_arrays(ends, pa.array(ids)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def pack_histogram(counts: dict[int, int], max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in a sequence) and how many sequences have each.

    ``counts`` maps a length (1 to ``max_tokens``) to its number of pieces; every piece is in
    exactly one sequence, and no sequence exceeds ``max_tokens``.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    def add(room: int, pattern: tuple[int, ...], packs: int) -> None:
        if pattern and packs:
            by_room.setdefault(room, []).append((pattern, packs))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                # New packs, each with as many of these pieces as fit.
                together = max_tokens // length
                for size, packs in ((together, left // together), (left % together, 1)):
                    add(max_tokens - size * length, (length,) * size, packs)
                break
            pattern, packs = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            moved = min(packs, left)
            add(room, pattern, packs - moved)
            add(room - length, (*pattern, length), moved)
            left -= moved
    return [entry for entries in by_room.values() for entry in entries]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Ranks of each length that a pattern takes: length, first rank, end, first sequence, offset."""
    slots, next_rank, sequence = [], {}, 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rank = next_rank.get(length, 0)
            slots.append((length, rank, rank + packs, sequence, offset))
            next_rank[length] = rank + packs
            offset += length
        sequence += packs
    return slots


def _ranked(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add ``rank`` from 0 within each length, without sorting a common length in one task."""
    spread = max(1, -(-max(histogram.values(), default=1) // RANKED_PIECES))
    shares = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shares.groupBy("length", "share")
        .agg(F.count(F.lit(1)).alias("pieces"))
        .select("length", "share", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    )
    order = Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return (
        shares.withColumn("place", F.row_number().over(order) - 1)
        .join(starts, ["length", "share"])
        .withColumn("rank", F.col("before") + F.col("place"))
        .drop("share", "place", "before")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, with_ids: bool = False) -> DataFrame:
    """Cut and pack all documents: one row per piece with its place in a sequence.

    A document's ids are its encoded text and a final end-of-document id; a null text has
    only that one. Returns ``doc_id``, ``start`` and ``length`` of the piece in its document,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there, and with ``with_ids`` the ``ids``. Rows that repeat
    a ``doc_id`` are packed as documents of their own.
    """
    ship_by_value()
    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    pieces = saved_table(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_cut(tokenizer_path, max_tokens, with_ids), schema))
    # At most max_tokens rows, and patterns in proportion to them, whatever the corpus size.
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(pack_histogram(histogram, max_tokens)),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offset bigint",
    )
    ranked = _ranked(pieces, histogram)
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= first_rank and rank < end_rank")
    return placed.select(
        *[name for name in pieces.columns if name != "ids"],
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
        *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer_path())
