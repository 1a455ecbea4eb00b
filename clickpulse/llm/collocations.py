"""Phrases whose words stand together more often than apart, the best of each language.

A phrase of two to four words scores high if its parts are rarely seen without each other:
``SCALE * f(phrase) / (f(first part) + f(rest))`` for its weakest cut. Of a phrase and a longer
one that covers most of its uses only the longer one is kept.

Counting every phrase would multiply the corpus. Phrases grow word by word instead, best
first: a phrase that begins with ``p`` is no more frequent than ``p``, so
``SCALE * f(p) / (f(first word) + f(p))`` bounds all their scores. Only beginnings whose bound
reaches the current level are expanded. The level starts at the scores of the best pairs and
sinks until the wanted number of phrases above it is settled in every language; what lies
below cannot matter.

The sets that steer a pass over the texts travel as bitmaps of fixed size. Those let a few
phrases too many be counted and never one too few.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.shingles import WordHasher, mix, text_slices
from clickpulse.llm.staging import read_table, saved_table
from clickpulse.udf_shipping import ship_by_value

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
SCALE = 2_000_000
# A phrase is dropped if one longer phrase around it has at least this percentage of its uses.
COVERED_PERCENT = 80
# Bitmaps have 2 ** FILTER_BITS bits (8 MB).
FILTER_BITS = 26
# Different phrases that a task holds before it hands their counts on.
HELD_PHRASES = 1_500_000
# Score levels are told apart to this many points.
LEVEL_STEP = 1000

WORDS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]
KEY = ["lang", *WORDS]
COUNTS = ", ".join(f"{c} bigint" for c in [*KEY, "n"])
# Stands in the first word's place for all words of a language.
ALL_WORDS = 0


class PhraseReader(WordHasher):
    """Hashes of the words of texts, and the piece between punctuation marks that each is in."""

    def __init__(self):
        super().__init__(seed=13)
        self.breaks = np.zeros(256, dtype=bool)
        self.breaks[[*b".,;:!?", *range(10, 14)]] = True
        self.space = self.breaks.copy()
        self.space[[9, 32]] = True
        self.table[self.space] = 0

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Word hashes, the text and the piece of each word, and where it starts."""
        hashes, first = self.words(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        word = ~self.space[data]
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        cuts = offsets[:-1][np.diff(offsets) > 0]
        starts[cuts] = word[cuts]
        starts = np.flatnonzero(starts)
        return hashes, text, np.cumsum(self.breaks[data])[starts] + text if len(starts) else text, starts


def phrase_key(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of a language and one to four words."""
    key = mix(lang)
    for word in words:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + word)
    return key


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Rows of (key, columns ..., count) with equal keys added up."""
    key, *columns, n = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(key)
    first = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0]) if len(key) else np.empty(0, np.int64)
    rows = order[first]
    return key[rows], *(c[rows] for c in columns), np.add.reduceat(n[order], first) if len(first) else n


def _count_phrases(size: int, wanted):
    """Arrow function of texts and language keys to the counts of their ``size``-word phrases.

    ``wanted(lang, words)`` tells which phrases count, if not all.
    """

    def batches_of(rows: tuple[np.ndarray, ...]):
        _, lang, *words, n = rows
        words += [np.zeros(len(n), np.uint64)] * (MAX_WORDS - size)
        columns = [c.view(np.int64) for c in (lang, *words)] + [n]
        for first in range(0, len(n), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c[first : first + (1 << 16)]) for c in columns], names=[*KEY, "n"])

    def run(batches):
        reader, held, n_held = PhraseReader(), [], 0
        for batch in batches:
            langs = batch.column(1).to_numpy().view(np.uint64)
            for row, data, offsets in text_slices(batch.column(0)):
                hashes, text, piece, _ = reader.read(data, offsets)
                if len(hashes) < size:
                    continue
                whole = piece[size - 1 :] == piece[: len(piece) - size + 1]
                lang = langs[row + text[: len(whole)]][whole]
                words = [hashes[i : i + len(whole)][whole] for i in range(size)]
                if wanted is not None:
                    keep = wanted(lang, words)
                    lang, words = lang[keep], [w[keep] for w in words]
                part = _merged([(phrase_key(lang, words), lang, *words, np.ones(len(lang), np.int64))])
                if size == 1:
                    kinds, totals = np.unique(lang, return_counts=True)
                    all_words = np.full(len(kinds), ALL_WORDS, np.uint64)
                    part = _merged([part, (phrase_key(kinds, [all_words]), kinds, all_words, totals)])
                held.append(part)
                n_held += len(part[0])
                if n_held > HELD_PHRASES:
                    held = [_merged(held)]
                    n_held = len(held[0][0])
                    if n_held > HELD_PHRASES // 2:
                        yield from batches_of(held[0])
                        held, n_held = [], 0
        if held:
            yield from batches_of(_merged(held))

    return run


def _bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """Bitmap of the phrases in ``phrases``."""

    def bits(batches):
        for batch in batches:
            lang, *words = (batch.column(i).to_numpy().view(np.uint64) for i in range(size + 1))
            key = phrase_key(lang, words) >> np.uint64(64 - FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64))], names=["bit"])

    # Spark numbers bits from one and splits them into buckets of 4096 bytes.
    bit = F.col("bit") + 1
    parts = (
        phrases.select(*KEY[: size + 1])
        .mapInArrow(bits, "bit bigint")
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part in parts:
        start = (part["bucket"] - 1) * len(part["bits"])
        bitmap[start : start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return bitmap


def _part(first: int, last: int) -> list[Column]:
    """Key columns of the words ``first`` to ``last`` (from 0, end exclusive) as a phrase of their own."""
    words = [F.col(w) for w in WORDS[first:last]]
    return [c.alias(w) for c, w in zip(words + [F.lit(0).cast("bigint")] * (MAX_WORDS - len(words)), WORDS)]


def _floor_score(a: Column, l: Column, r: Column) -> Column:
    """Exact for any counts: the product may not fit into 64 bits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(8,0)") * wide(a), wide(l) + wide(r))


def _scored(phrases: DataFrame, size: int, known: DataFrame) -> DataFrame:
    """Phrases of ``size`` words with the parts and score of their weakest cut."""
    cuts = F.array(*(F.struct(F.lit(k).alias("cut"), F.struct(*_part(0, k)).alias("left"), F.struct(*_part(k, size)).alias("right")) for k in range(1, size)))
    pieces = phrases.select(*KEY, F.col("n").alias("a"), F.explode(cuts).alias("c")).select(*KEY, "a", "c.*")
    for side, count in (("left", "l"), ("right", "r")):
        counts = known.select("lang", F.struct(*WORDS).alias(side), F.col("n").alias(count))
        pieces = pieces.join(counts, ["lang", side])
    weakest = F.min(F.struct(_floor_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("weakest")
    return pieces.groupBy(*KEY, "a").agg(weakest).select(*KEY, "a", "weakest.l", "weakest.r", "weakest.score")


def _levels(scored: DataFrame, wanted: int) -> dict[int, int]:
    """For each language the score that about ``wanted`` phrases reach; 0 if it has fewer."""
    steps = scored.groupBy("lang", F.floor(F.col("score") / LEVEL_STEP).alias("step")).count().collect()
    levels: dict[int, int] = {}
    reached: dict[int, int] = {}
    for row in sorted(steps, key=lambda r: -r["step"]):
        lang = row["lang"]
        if reached.get(lang, 0) < wanted:
            reached[lang] = reached.get(lang, 0) + row["count"]
            levels[lang] = row["step"] * LEVEL_STEP
    return {lang: level if reached[lang] >= wanted else 0 for lang, level in levels.items()}


class _Growth:
    """Counts of phrases found so far, and the passes over the texts that find more."""

    def __init__(self, texts: DataFrame, min_count: int):
        self.texts, self.min_count = texts, min_count
        words = self.count(1, None, F.col("w1") == ALL_WORDS)
        self.totals = words.where(F.col("w1") == ALL_WORDS).select("lang", F.col("n").alias("n"))
        self.words = words.where((F.col("w1") != ALL_WORDS) & (F.col("n") >= min_count))
        frequent = _bitmap(self.words, 1)
        self.pairs = self.count(2, lambda lang, w: in_bitmap(frequent, phrase_key(lang, w[:1])) & in_bitmap(frequent, phrase_key(lang, w[1:])))

    def count(self, size: int, wanted, also: Column | None = None) -> DataFrame:
        counts = self.texts.mapInArrow(_count_phrases(size, wanted), COUNTS).groupBy(*KEY).agg(F.sum("n").alias("n"))
        often = F.col("n") >= self.min_count
        return saved_table(counts.where(often if also is None else often | also))

    def extended(self, size: int, shorter: DataFrame, scored: DataFrame, level: Column) -> DataFrame:
        """Phrases of ``size`` words that can reach ``level`` or cover a shorter one that does.

        The first have a beginning whose bound reaches the level; the others begin or end
        with the phrase that they cover.
        """
        first = self.words.select("lang", "w1", F.col("n").alias("first"))
        bound = _floor_score(F.col("n"), F.col("first"), F.col("n"))
        promising = _bitmap(shorter.join(first, ["lang", "w1"]).where(bound >= level), size - 1)
        reaching = _bitmap(scored.where(F.col("score") >= level), size - 1)
        frequent = _bitmap(shorter, size - 1) if size == 3 else None

        def wanted(lang, w):
            begin, end = phrase_key(lang, w[:-1]), phrase_key(lang, w[1:])
            if frequent is None:
                return in_bitmap(promising, begin) | in_bitmap(reaching, end)
            return (in_bitmap(promising, begin) & in_bitmap(frequent, end)) | (in_bitmap(reaching, end) & in_bitmap(frequent, begin))

        return self.count(size, wanted)

    def with_parts(self, phrases: DataFrame, size: int, known: DataFrame) -> DataFrame:
        """``known`` with the counts of all phrases that are left when ``phrases`` lose their first or last word."""
        parts = phrases.select("lang", *_part(1, size)).unionByName(phrases.select("lang", *_part(0, size - 1)))
        missing = saved_table(parts.distinct().join(known, KEY, "left_anti"))
        if missing.isEmpty():
            return known
        bitmap = _bitmap(missing, size - 1)
        more = self.count(size - 1, lambda lang, w: in_bitmap(bitmap, phrase_key(lang, w)))
        return known.unionByName(more.join(known, KEY, "left_anti"))


def _uncovered(scored: DataFrame, longer: DataFrame) -> DataFrame:
    """``scored`` without the phrases that one longer phrase mostly covers.

    Phrases that are longer by one word are enough: if a still longer one covers a phrase, so
    does every phrase between them.
    """
    size = F.when(F.col("w4") != 0, 4).otherwise(3)
    inner = [F.struct(*_part(i, i + k)) for k in (2, 3) for i in (0, 1)]
    parts = F.when(size == 3, F.array(*inner[:2])).otherwise(F.array(*inner[2:]))
    covers = longer.select("lang", F.explode(parts).alias("part"), "n").groupBy("lang", "part").agg(F.max("n").alias("most"))
    joined = scored.join(covers.select("lang", "part.*", "most"), KEY, "left")
    return joined.where(F.col("most").isNull() | (100 * F.col("most") < COVERED_PERCENT * F.col("a"))).drop("most")


def _spell(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """``phrases`` with their words as text in ``phrase``."""
    places = phrases.select(*KEY, F.posexplode(F.array(*WORDS)).alias("place", "word")).where("word != 0")
    bitmap = _bitmap(places.select(F.lit(0).cast("bigint").alias("lang"), F.col("word").alias("w1"), *WORDS[1:]), 1)

    def spellings(batches):
        reader, seen = PhraseReader(), np.empty(0, np.uint64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                hashes, _, _, starts = reader.read(data, offsets)
                fresh, rows = np.unique(hashes, return_index=True)
                new = in_bitmap(bitmap, phrase_key(np.zeros(len(fresh), np.uint64), [fresh])) & ~np.isin(fresh, seen)
                seen = np.concatenate([seen, fresh[new]])
                ends = np.flatnonzero(np.r_[reader.space[data], True])
                ends = np.minimum(ends[np.searchsorted(ends, starts[rows[new]])], offsets[np.searchsorted(offsets, starts[rows[new]], side="right")])
                words = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[rows[new]], ends)]
                yield pa.RecordBatch.from_arrays([pa.array(fresh[new].view(np.int64)), pa.array(words, pa.string())], names=["word", "text"])

    spelled = texts.mapInArrow(spellings, "word bigint, text string").groupBy("word").agg(F.min("text").alias("text"))
    phrase = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda s: s["text"]), " ")
    return phrases.join(places.join(spelled, "word").groupBy(*KEY).agg(phrase.alias("phrase")), KEY)


def mine_collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text``. ``a`` is the number of uses of
    the phrase, ``l`` and ``r`` those of the parts at its weakest cut, ``n`` the number of words
    in the language. Best scores come first, then frequent phrases, then in byte order. Words
    lose the case of A to Z and end at blanks and at ``.,;:!?``; no phrase runs over such a mark
    or a line end. Null and empty texts have no words. Languages without a phrase of
    ``min_count`` uses have no row.
    """
    ship_by_value()
    name = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", F.xxhash64(name).alias("lang"))
    growth = _Growth(texts, min_count)
    counted = growth.words.unionByName(growth.pairs)
    pairs = saved_table(_scored(growth.pairs, 2, counted))
    found, open_langs, wanted = [], None, 2 * top
    while open_langs is None or open_langs:
        left = pairs if open_langs is None else pairs.where(F.col("lang").isin(open_langs))
        levels = _levels(left, wanted)
        if not levels:
            break
        # No other language takes part in this round.
        level = reduce(lambda rest, item: F.when(F.col("lang") == item[0], item[1]).otherwise(rest), levels.items(), F.lit(SCALE))
        triples = growth.extended(3, growth.pairs, left, level)
        scored_triples = saved_table(_scored(triples, 3, counted))
        fours = growth.extended(4, triples, scored_triples, level)
        known = growth.with_parts(fours, 4, counted.unionByName(triples))
        scored = left.unionByName(scored_triples).unionByName(_scored(fours, 4, known)).where(F.col("score") >= level)
        settled = saved_table(_uncovered(scored, triples.unionByName(fours)))
        enough = {r["lang"] for r in settled.groupBy("lang").count().where(F.col("count") >= top).collect()}
        done = [lang for lang, reached in levels.items() if lang in enough or reached == 0]
        found.append(settled.where(F.col("lang").isin(done)))
        open_langs, wanted = [lang for lang in levels if lang not in done], 8 * wanted
    if not found:
        found = [pairs.limit(0)]
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = saved_table(reduce(DataFrame.unionByName, found).withColumn("place", F.rank().over(best)).where(F.col("place") <= top))
    names = docs.select(F.xxhash64(name).alias("lang"), name.alias("name")).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        _spell(best.drop("place"), texts)
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= top)
        .join(growth.totals, "lang")
        .join(names, "lang")
        .select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of every language in ``documents``."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
