"""Toxic texts by a weighted lexicon, found in one pass over a text however it is disguised.

Texts and lexicon are folded first: letters of other scripts that look Latin become Latin,
digits that stand for letters become those letters, and marks are dropped. An Aho-Corasick
automaton then finds all entries at once. Their weights, divided by the length of the text,
give the score; a word inside an exception phrase ("white trash", but not "trash can") does
not count.

Entries, weights and exceptions are learned from labelled documents: an entry is a word or
the beginning of words that toxic texts use more often than chance explains.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.staging import read_table, saved_table
from clickpulse.udf_shipping import ship_by_value

# Labelled documents of each label used for learning, those with the smallest id hashes.
MAX_LABELLED = 5_000
# Entries and exception phrases at most.
MAX_ENTRIES = 2_000
# Log-likelihood ratio that an entry needs: about one chance in two million that it is no sign.
MIN_EVIDENCE = 25.0
# A word is typical of a text if it makes up at least this share of its words.
TYPICAL_SHARE = 1 / 200
# Lengths of the beginnings of words that can be entries.
STEM_LENGTHS = range(4, 9)
# Clean documents that must use a phrase with an entry before it becomes an exception.
MIN_EXCEPTION_DOCS = 10
# Words added to the length of a text, so that one hit in a tiny text is no proof.
EXTRA_WORDS = 30

# Letters of other scripts, and digits and signs, by the Latin letter they are read as. One
# stands for i as well as l, so both fold to i.
LOOKALIKES = {
    "аα": "a", "в": "b", "сϲ": "c", "еε": "e", "н": "h", "іιlӏ": "i", "ј": "j", "кκ": "k", "м": "m", "п": "n",
    "оοσ": "o", "рρ": "p", "ѕ": "s", "тτ": "t", "υ": "u", "ν": "v", "ш": "w", "хχ": "x", "уγ": "y",
    "0": "o", "1": "i", "3": "e", "4@": "a", "5$": "s", "7": "t", "8": "b", "9": "g",
}


class _Folds(dict):
    """Translation of single characters, filled as they come up."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = unicodedata.category(char)
        if kind in ("Mn", "Me", "Cf"):
            folded = ""
        elif char.isalnum():
            folded = char
        else:
            folded = " "
        self[code] = folded
        return folded


_FOLDS = _Folds({ord(c): latin for alike, latin in LOOKALIKES.items() for c in alike})


def folded_words(text: str | None) -> list[str]:
    """The words of a text, without case, marks and disguises."""
    return unicodedata.normalize("NFKC", text or "").lower().translate(_FOLDS).split()


def features_of(word: str) -> list[str]:
    """A word as an entry (with a space behind) and its beginnings."""
    return [word + " ", *(word[:n] for n in STEM_LENGTHS if n < len(word))]


@dataclass
class Lexicon:
    """Entries with their weights, exception phrases, and how a measured text becomes a score.

    An entry that ends in a space is a whole word, any other the beginning of a word.
    """

    entries: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            machine.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in self.exceptions:
            machine.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(machine):
            machine.make_automaton()
        return machine

    def score(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(design(measured) @ self.weights, -500, 500)))


def find_hits(machine: ahocorasick.Automaton, text: str) -> list[tuple[int, float]]:
    """Start and weight of every entry in ``text`` (words between single spaces) outside exceptions."""
    if not len(machine):
        return []
    found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in machine.iter(text)]
    spared = [(start, end) for start, end, weight in found if weight is None]
    return [(s, w) for s, e, w in found if w is not None and not any(a <= s and e <= b for a, b in spared)]


def measure(machine: ahocorasick.Automaton, texts: pa.Array) -> np.ndarray:
    """Sum of weights, hits and words of each text."""
    rows = []
    for text in texts:
        words = folded_words(text.as_py())
        hits = find_hits(machine, f" {' '.join(words)} ") if words else []
        rows.append((math.fsum(w for _, w in hits), len(hits), len(words)))
    return np.array(rows, dtype=float).reshape(-1, 3)


def design(measured: np.ndarray) -> np.ndarray:
    """Inputs of the score: weight per length, number of hits, and a constant."""
    weight, hits, words = measured.T
    return np.column_stack([np.log1p(100 * weight / (words + EXTRA_WORDS)), np.log1p(hits), np.ones(len(words))])


def fit_score(measured: np.ndarray, toxic: np.ndarray, rates: dict[int, float]) -> np.ndarray:
    """Logistic regression by Newton steps; ``rates`` are the documents that each sampled one stands for."""
    x, y = design(measured), toxic.astype(float)
    importance = np.where(toxic, rates.get(1, 1.0), rates.get(0, 1.0))
    importance = importance / importance.sum()
    weights, ridge = np.zeros(3), np.diag([1e-4, 1e-4, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        gradient = x.T @ (importance * (y - p)) - ridge @ weights
        curvature = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step * min(1.0, 3 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _count(counted):
    """Arrow function of texts and labels: documents of each label by what ``counted`` finds in a text."""

    def run(batches):
        totals: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                totals[toxic].update(counted(folded_words(text.as_py())))
        keys = list(totals[0].keys() | totals[1].keys())
        for first in range(0, len(keys), 50_000):
            some = keys[first : first + 50_000]
            columns = [pa.array(some), *(pa.array([totals[t][k] for k in some], pa.int64()) for t in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    return run


def _typical_features(words: list[str]) -> set[str]:
    counts: Counter = Counter()
    for word, n in Counter(words).items():
        for feature in features_of(word):
            counts[feature] += n
    return {feature for feature, n in counts.items() if n >= TYPICAL_SHARE * len(words)}


def _evidence(clean_docs: int, toxic_docs: int) -> Column:
    """Log-likelihood ratio of the documents with a feature, against equal use in both kinds."""
    share = (F.col("clean") + F.col("toxic")) / F.lit(clean_docs + toxic_docs)

    def part(n: Column, total: int) -> Column:
        return F.when(n > 0, n * F.log(n / total / share)).otherwise(0.0) + F.when(
            n < total, (total - n) * F.log((total - n) / total / (1 - share))
        ).otherwise(0.0)

    return 2 * (part(F.col("clean"), clean_docs) + part(F.col("toxic"), toxic_docs))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) that are not held out.

    At most ``max_labelled`` documents of each label are read, those with the smallest hashes
    of their ids. Null labels and labels without a document are left out. Without documents of
    both kinds the lexicon is empty and every text scores 0.5.
    """
    ship_by_value()
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for t in (0, 1)]
    sample = saved_table(docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic"))
    read = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(read) < 2:
        return Lexicon({})
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    shape = "feature string, clean bigint, toxic bigint"
    summed = lambda counts: counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    more_toxic = F.col("toxic") * read[0] > 2 * F.col("clean") * read[1]
    signs = summed(sample.mapInArrow(_count(_typical_features), shape)).where(more_toxic)
    signs = signs.withColumn("evidence", _evidence(read[0], read[1])).where(F.col("evidence") > MIN_EVIDENCE)
    # Of beginnings with equal evidence the longest comes first, whole words before all.
    best = signs.orderBy(F.desc("evidence"), F.desc(F.length("feature")), "feature").limit(10 * MAX_ENTRIES).collect()
    entries: dict[str, float] = {}
    beginnings: set[str] = set()
    for row in best:
        word = row["feature"]
        if len(entries) < MAX_ENTRIES and word not in beginnings and not any(word[:n] in entries for n in range(1, len(word))):
            entries[word] = math.log((row["toxic"] + 0.5) / (read[1] + 1)) - math.log((row["clean"] + 0.5) / (read[0] + 1))
            beginnings.update(word[:n] for n in range(1, len(word)))

    def phrases(words: list[str]) -> set[str]:
        marked = [any(f in entries for f in features_of(word)) for word in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], marked, marked[1:]) if x != y}

    harmless = summed(sample.mapInArrow(_count(phrases), shape)).where(
        (F.col("clean") >= MIN_EXCEPTION_DOCS) & (F.col("clean") * read[1] > 10 * F.col("toxic") * read[0])
    )
    exceptions = {r["feature"] for r in harmless.orderBy(F.desc("clean"), "feature").limit(MAX_ENTRIES).collect()}
    lexicon = Lexicon(entries, exceptions)

    def measured(batches):
        machine = lexicon.automaton()
        for batch in batches:
            columns = [pa.array(c) for c in measure(machine, batch.column(0)).T]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], names=["weight", "hits", "words", "toxic"])

    table = sample.mapInArrow(measured, "weight double, hits double, words double, toxic int").orderBy("toxic", "words", "weight", "hits").toArrow()
    values = np.column_stack([table[c].to_numpy() for c in ("weight", "hits", "words")])
    lexicon.weights = fit_score(values, table["toxic"].to_numpy() == 1, {t: totals[t] / read[t] for t in read})
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``n_hits`` of every row; null texts score as empty ones."""
    ship_by_value()

    def run(batches):
        machine = lexicon.automaton()
        for batch in batches:
            values = measure(machine, batch.column(1))
            columns = [batch.column(0), pa.array(lexicon.score(values)), pa.array(values[:, 1].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "n_hits"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double, n_hits bigint")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out; toxic from 0.3."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_hits"
    )
