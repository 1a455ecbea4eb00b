"""Text quality from preference pairs: a Bradley-Terry ranking with a quantile threshold.

Every pair of a good and a bad labelled document says that the first is preferred. The
model gives a document the score ``w . x`` of its text statistics and fits ``w`` by logistic
loss on the differences ``x_good - x_bad``. The threshold is a quantile of the scores of all
labelled documents: the share of bad ones among them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.shingles import WordHasher, shingle_sets, text_slices
from clickpulse.llm.staging import read_table, saved
from clickpulse.udf_shipping import ship_by_value

# Labelled documents of each label used for fitting, those with the smallest id hashes.
MAX_LABELLED = 10_000
# Preference pairs drawn from them.
PAIRS = 200_000
RIDGE = 1e-3

# Byte classes whose shares describe a text; bytes in none of them are letters of other scripts.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\x0b\x0c\r",
    b"\n",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    kinds = np.full(256, len(BYTE_CLASSES), dtype=np.int64)
    for kind, members in enumerate(BYTE_CLASSES):
        kinds[list(members)] = kind
    n_kinds = len(BYTE_CLASSES) + 1
    hasher, parts = WordHasher(), []
    for _, data, offsets in text_slices(texts):
        rows = len(offsets) - 1
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(rows) * n_kinds, sizes)
        shares = np.bincount(owner + kinds[data], minlength=rows * n_kinds).reshape(rows, n_kinds) / np.maximum(sizes, 1)[:, None]
        hashes, first = hasher.words(data, offsets)
        words = np.diff(first)
        distinct = np.diff(shingle_sets(hashes, first, 1)[1])
        triples = np.diff(shingle_sets(hashes, first, 3)[1])
        some = np.maximum(words, 1)
        parts.append(
            np.column_stack(
                [
                    np.log1p(100 * shares),
                    np.log1p(words),
                    np.log1p(sizes / some),
                    distinct / some,
                    np.where(words > 2, 1 - triples / np.maximum(words - 2, 1), 0),
                ]
            )
        )
    return np.concatenate(parts) if parts else np.empty((0, n_kinds + 4))


@dataclass
class Ranking:
    """A fitted ranking; ``score`` is above 0.5 for texts above the threshold."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        return (statistics - self.center) / self.scale @ self.weights - self.threshold

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(statistics), -500, 500)))


def fit_ranking(statistics: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 5) -> Ranking:
    """Fit the ranking by Newton steps on ``pairs`` random pairs of a good and a bad text.

    Without texts of both kinds nothing can be compared: every text then scores 0.5.
    """
    width = statistics.shape[1]
    if not good.any() or good.all():
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    center, scale = statistics.mean(axis=0), statistics.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    scaled = (statistics - center) / scale
    random = np.random.default_rng(seed)
    better, worse = (scaled[random.choice(np.flatnonzero(mask), pairs)] for mask in (good, ~good))
    difference = better - worse
    weights = np.zeros(width)
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        gradient = difference.T @ lost / pairs - RIDGE * weights
        curvature = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + RIDGE * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    scores = np.sort(scaled @ weights)
    # Midway between the scores on both sides of the quantile.
    bad = int((~good).sum())
    return Ranking(center, scale, weights, float((scores[bad - 1] + scores[bad]) / 2))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_ranking(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Ranking:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1) that are not held out.

    At most ``max_labelled`` documents of each label are used for the weights, those with the
    smallest hashes of their ids; the threshold comes from the scores of all. Labels without a
    document and null labels are left out.
    """
    ship_by_value()
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", "quality").distinct()
    chosen = [
        usable.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for quality in (0, 1)
    ]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def measure(batches):
        for batch in batches:
            values = text_statistics(batch.column(1))
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], names=["doc_id", "quality", "x"])

    measured = texts.select("doc_id", "text", F.col("quality").cast("int")).mapInArrow(
        measure, "doc_id bigint, quality int, x array<double>"
    )
    rows = measured.dropDuplicates(["doc_id", "quality"]).orderBy("doc_id", "quality").toArrow()
    if rows.num_rows == 0:
        return fit_ranking(np.zeros((0, len(BYTE_CLASSES) + 5)), np.zeros(0, bool))
    statistics = rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    ranking = replace(fit_ranking(statistics, rows["quality"].to_numpy() == 1), threshold=0.0)
    return replace(ranking, threshold=_threshold(docs, usable, ranking))


def _threshold(docs: DataFrame, labels: DataFrame, ranking: Ranking) -> float:
    """The score that as large a part of the labelled documents lies below as is bad."""

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranking.margin(text_statistics(batch.column(1))))], names=["doc_id", "margin"])

    # Scores are joined with the labels, not texts.
    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, margin double")
    margins = saved(scored.join(labels, "doc_id").select("margin", "quality"))
    documents, bad = margins.agg(F.count("quality"), F.count_if(F.col("quality") == 0)).first()
    if bad in (0, documents):
        return 0.0
    # Midway between the scores on both sides of the quantile.
    sides = [bad / documents, (bad + 1) / documents]
    return float(np.mean(margins.agg(F.percentile_approx("margin", sides, 100_000)).first()[0]))


def score_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts score as empty ones."""
    ship_by_value()

    def run(batches):
        for batch in batches:
            scores = ranking.score(text_statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def keep_good_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with all their columns."""
    ship_by_value()
    text = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(ranking.score(text_statistics(batch.column(text))) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    ranking = train_ranking(docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs, ranking).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
