"""Remove passages that occur more than once in a corpus, by a distributed suffix sort.

Every byte covered by a string of 400 bytes that also starts anywhere else is removed.
Sorting the suffix of every position would multiply the corpus, so suffixes start at anchors
only: of the 100-byte strings inside a 400-byte window, the one with the smallest hash is the
window's anchor. Equal windows have their anchor at the same place, so two of them meet as
neighbours among the sorted suffixes of their anchors.

1. Anchor strings are counted. Those found more than once go into a bitmap of bounded size.
2. Each task finds its anchors again, sorts the suffixes of those in the bitmap into runs and
   sends them front-coded, by range. No table of anchors is joined with the texts.
3. Each range merges its runs with a tournament that never compares a known prefix again.
   The prefixes shared by neighbours, with the bytes before the anchors, tell which windows
   around an anchor have an equal elsewhere.

Passages can be measured in words instead: every word is replaced by a code of four bytes, and
the same sort looks for equal windows of codes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.merge_runs import merge_front_coded, shared_prefixes
from clickpulse.llm.shingles import WordHasher, mix, text_slices
from clickpulse.llm.staging import map_sorted_groups, read_table, saved_table
from clickpulse.udf_shipping import ship_by_value

MATCH_BYTES = 400
ANCHOR_BYTES = 100
# A passage measured in words is cut if it has more than this many.
PASSAGE_WORDS = 50
# Bytes of a word's code, and words in an anchor of such passages.
CODE_BYTES = 4
ANCHOR_WORDS = 12
# Suffixes sorted at once by a task.
RUN_SUFFIXES = 50_000
# Suffixes merged at once, about: the number of ranges follows from it.
RANGE_SUFFIXES = 20_000
# An anchor string found more often than this would fill a range by itself. Its windows are
# counted by digest instead, which combines before it shuffles.
COMMON_ANCHOR = 100_000
# The bitmap of repeated anchor strings has about this many bits for each, and at most 2 ** 28
# (32 MB). A fuller one only lets more suffixes be sorted.
BITS_PER_ANCHOR = 16
MAX_BITMAP = 28

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_GRAM_BYTES = 8

TEXT_KEY = ["text_hash", "n_bytes"]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class AnchorFinder:
    """Finds the anchors of all windows of a slice of texts."""

    def __init__(self, match_bytes: int = MATCH_BYTES, anchor_bytes: int = ANCHOR_BYTES):
        self.match, self.anchor = match_bytes, anchor_bytes
        self.bytes = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text number, anchor, first and last window start, and hash of the anchor's bytes."""
        n, width = len(data), self.match - self.anchor + 1
        starts = n - self.match + 1
        if starts <= 0:
            return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
        if len(self.powers) <= n:
            self.powers, self.inverses = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.bytes[data] * self.powers[:n], out=sums[1:])
        grams = mix((sums[self.anchor :] - sums[: -self.anchor]) * self.inverses[: n - self.anchor + 1])
        # Smallest hash, leftmost on ties: high half hash, low half position.
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        rows = -(-len(ranked) // width)
        blocks = np.full(rows * width, np.iinfo(np.uint64).max)
        blocks[: len(ranked)] = ranked
        blocks = blocks.reshape(rows, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        anchors = (np.minimum(ahead[:starts], behind[width - 1 : width - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Only windows inside one text count.
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        inside = np.flatnonzero(text[:starts] == text[self.match - 1 :])
        if len(inside) == 0:
            return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
        change = np.flatnonzero(np.diff(anchors[inside]) != 0) + 1
        first, last = inside[np.r_[0, change]], inside[np.r_[change - 1, len(inside) - 1]]
        place = anchors[first]
        owner = text[first]
        base = offsets[owner]
        # The chosen hashes are all small; mixed once more they spread evenly over the ranges.
        return owner, place - base, first - base, last - base, mix(grams[place] ^ _BASE)


def _count_anchors(match_bytes: int, anchor_bytes: int):
    """Arrow function: texts to the hashes of their anchor strings, counted slice by slice."""

    def run(batches):
        finder = AnchorFinder(match_bytes, anchor_bytes)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                grams, uses = np.unique(finder.find(data, offsets)[4], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(uses)], names=["gram", "uses"])

    return run


class GramSet:
    """A bitmap of anchor hashes; it may hold a few that were not put in, and misses none."""

    def __init__(self, grams: DataFrame, size: int):
        self.bits = min(max((size * BITS_PER_ANCHOR).bit_length(), 15), MAX_BITMAP)
        bit = F.shiftrightunsigned("gram", 64 - self.bits) + 1
        parts = grams.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        self.bitmap = np.zeros((1 << self.bits) // 8, np.uint8)
        for part in parts.collect():
            start = (part["part"] - 1) * len(part["bits"])
            self.bitmap[start : start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)

    def holds(self, grams: np.ndarray) -> np.ndarray:
        bits = grams >> np.uint64(64 - self.bits)
        return (self.bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


_RUN_SCHEMA = (
    "range int, shared array<int>, rests array<binary>, lefts array<binary>, "
    "text_hash array<bigint>, n_bytes array<int>, place array<int>"
)


def _lists(columns: list[list], kinds: list[pa.DataType], cuts: np.ndarray) -> list[pa.Array]:
    ends = pa.array(cuts.astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(values, kind)) for values, kind in zip(columns, kinds)]


def _sorted_run(suffixes: list[tuple], match_bytes: int, range_bits: int) -> pa.RecordBatch:
    """One front-coded row per range. Of a text's copies two are sent, which show the repeat."""
    suffixes.sort()
    suffixes = [s for i, s in enumerate(suffixes) if i < 2 or s != suffixes[i - 2]]
    shared = shared_prefixes([s[0] for s in suffixes], _GRAM_BYTES + match_bytes)
    ranges = np.array([int.from_bytes(s[0][:_GRAM_BYTES]) >> (64 - range_bits) if range_bits else 0 for s in suffixes])
    cuts = np.r_[0, np.flatnonzero(np.diff(ranges)) + 1, len(suffixes)]
    shared[cuts[:-1]] = 0
    rests = [s[0][k:] for s, k in zip(suffixes, shared)]
    columns = [shared, rests, *([s[i] for s in suffixes] for i in range(1, 5))]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges[cuts[:-1]], pa.int32()), *_lists(columns, kinds, cuts)],
        names=["range", "shared", "rests", "lefts", *TEXT_KEY, "place"],
    )


def _sort_suffixes(match_bytes: int, anchor_bytes: int, range_bits: int, wanted):
    """Arrow function: texts to front-coded runs of the suffixes of their ``wanted`` anchors."""

    def run(batches):
        finder = AnchorFinder(match_bytes, anchor_bytes)
        suffixes: list[tuple] = []
        for batch in batches:
            hashes, sizes = (batch.column(i).to_pylist() for i in (1, 2))
            for row, data, offsets in text_slices(batch.column(0)):
                anchors = finder.find(data, offsets)
                keep = wanted(anchors[4])
                owner, place, low, high, gram = (a[keep].tolist() for a in anchors)
                text, last = b"", -1
                for i, at, first, end, key in zip(owner, place, low, high, gram):
                    if i != last:
                        text, last = data[offsets[i] : offsets[i + 1]].tobytes(), i
                    suffix = key.to_bytes(_GRAM_BYTES) + text[at : end + match_bytes]
                    suffixes.append((suffix, text[first:at][::-1], hashes[row + i], sizes[row + i], at))
                    if len(suffixes) >= RUN_SUFFIXES:
                        yield _sorted_run(suffixes, match_bytes, range_bits)
                        suffixes = []
        if suffixes:
            yield _sorted_run(suffixes, match_bytes, range_bits)

    return run


def equal_windows(shared: np.ndarray, rights: np.ndarray, lefts: list[bytes], match_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Around each sorted suffix, the farthest and nearest window start that has an equal elsewhere.

    ``shared`` is the prefix each suffix shares with the one before, ``rights`` their lengths
    and ``lefts`` the bytes before them, last first. Starts are counted in bytes before the
    suffix; (-1, ...) means that no window has an equal.
    """
    n = len(shared)
    farthest, nearest = np.full(n, -1), np.full(n, match_bytes)
    left_sizes = np.fromiter(map(len, lefts), dtype=np.int64, count=n)
    deepest = int(left_sizes.max(initial=0))
    before = np.frombuffer(b"".join(s.ljust(deepest, b"\0") for s in lefts), dtype=np.uint8).reshape(n, deepest)
    hashes = np.zeros(n, np.uint64)
    for back in range(deepest + 1):
        if back:
            hashes = mix(hashes + before[:, back - 1] + np.uint64(1))
        # Suffixes that agree on the rest of the window are neighbours.
        group = np.cumsum(shared < match_bytes - back)
        own = np.flatnonzero((left_sizes >= back) & (rights >= match_bytes - back))
        if len(own) < 2:
            continue
        key = mix(group[own].astype(np.uint64)) + hashes[own]
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        found = own[order[np.r_[same, False] | np.r_[False, same]]]
        farthest[found] = back
        nearest[found] = np.minimum(nearest[found], back)
    return farthest, nearest


def _merge_range(match_bytes: int):
    """Function of one range: its runs, merged, to the spans of repeated windows."""

    def run(rows: pa.Table) -> pa.RecordBatch | None:
        runs = [rows[name].to_pylist() for name in ("shared", "rests")]
        others = [rows[name].to_pylist() for name in ("lefts", *TEXT_KEY, "place")]
        taken = [0] * rows.num_rows
        shared, rights, merged = [], [], []
        for source, common, suffix in merge_front_coded(list(zip(*runs))):
            shared.append(common - _GRAM_BYTES)
            rights.append(len(suffix) - _GRAM_BYTES)
            merged.append(tuple(column[source][taken[source]] for column in others))
            taken[source] += 1
        lefts, hashes, sizes, places = zip(*merged)
        farthest, nearest = equal_windows(np.array(shared), np.array(rights), list(lefts), match_bytes)
        found = farthest >= 0
        place = np.array(places)[found]
        columns = [np.array(hashes)[found], np.array(sizes)[found], place - farthest[found], place - nearest[found] + match_bytes]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], names=[*TEXT_KEY, "start", "end"]
        )

    return run


def _window_digests(match_bytes: int, anchor_bytes: int, step: int, wanted):
    """Arrow function: texts to one digest per window, every ``step`` bytes, around their ``wanted`` anchors."""

    def run(batches):
        finder = AnchorFinder(match_bytes, anchor_bytes)
        for batch in batches:
            hashes, sizes = (batch.column(i).to_numpy() for i in (1, 2))
            for row, data, offsets in text_slices(batch.column(0)):
                owner, _, low, high, gram = finder.find(data, offsets)
                keep = np.flatnonzero(wanted(gram))
                starts = [np.arange(-(-low[i] // step) * step, high[i] + 1, step) for i in keep]
                if not starts:
                    continue
                owner = np.repeat(owner[keep], [len(s) for s in starts])
                starts = np.concatenate(starts)
                places = (offsets[owner] + starts).tolist()
                digests = [hashlib.blake2b(data[p : p + match_bytes], digest_size=16).digest() for p in places]
                columns = [pa.array(digests, pa.binary()), *(pa.array(c) for c in (hashes[row + owner], sizes[row + owner], starts.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, names=["digest", *TEXT_KEY, "start"])

    return run


def _common_spans(windows: DataFrame, match_bytes: int) -> DataFrame:
    """The windows whose digest occurs again, in the same text, a copy of it or another."""
    windows = saved_table(windows.groupBy("digest", *TEXT_KEY, "start").agg(F.count(F.lit(1)).alias("uses")))
    repeated = windows.groupBy("digest").agg(F.sum("uses").alias("all_uses")).where("all_uses > 1").select("digest")
    return windows.join(repeated, "digest").select(*TEXT_KEY, "start", (F.col("start") + match_bytes).alias("end"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``text`` with a key of its own; null is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("text", F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("n_bytes"))


def repeated_spans(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, anchor_bytes: int = ANCHOR_BYTES, common_anchor: int = COMMON_ANCHOR
) -> DataFrame:
    """Repeated passages by text: ``text_hash, n_bytes, spans`` (sorted array of start, end).

    Spans are byte positions and may overlap. Texts without repeated passages have no row.
    """
    return _repeated(_keyed(docs).where(F.col("n_bytes") >= match_bytes), match_bytes, anchor_bytes, common_anchor)


def _repeated(texts: DataFrame, match_bytes: int, anchor_bytes: int, common_anchor: int, step: int = 1, coded=iter) -> DataFrame:
    """Repeated spans of ``texts`` (``text, text_hash, n_bytes``).

    ``step`` is 1, or the distance of possible window starts if they are aligned. ``coded``
    turns batches of texts into those that are searched. It runs in the same Python worker as
    the search, as a step of its own would take a second worker for every task.
    """
    ship_by_value()
    search = lambda function, schema: texts.mapInArrow(lambda batches: function(coded(batches)), schema)
    counts = search(_count_anchors(match_bytes, anchor_bytes), "gram bigint, uses bigint")
    repeated = saved_table(counts.groupBy("gram").agg(F.sum("uses").alias("uses")).where("uses > 1"))
    common = F.col("uses") > common_anchor
    suffixes, n_grams, n_common = (v or 0 for v in repeated.agg(F.sum("uses"), F.count("gram"), F.count_if(common)).first())
    range_bits = (suffixes // RANGE_SUFFIXES).bit_length()
    all_grams, common_grams = GramSet(repeated, n_grams), GramSet(repeated.where(common), n_common)
    is_common = lambda grams: common_grams.holds(grams)
    is_sorted = lambda grams: all_grams.holds(grams) & ~common_grams.holds(grams)
    runs = search(_sort_suffixes(match_bytes, anchor_bytes, range_bits, is_sorted), _RUN_SCHEMA)
    spans = map_sorted_groups(
        runs, ["range"], _merge_range(match_bytes), "text_hash bigint, n_bytes int, start int, end int", partitions=1 << range_bits
    )
    if n_common:
        digests = _window_digests(match_bytes, anchor_bytes, step, is_common)
        windows = search(digests, "digest binary, text_hash bigint, n_bytes int, start int")
        spans = spans.unionByName(_common_spans(windows, match_bytes))
    return spans.distinct().groupBy(*TEXT_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


class WordCoder(WordHasher):
    """Replaces words by codes of four bytes, so that passages of as many words are equally long.

    A word is a run without white space, or one character of a script written without spaces;
    the case of A to Z does not count. Two words share a code with a chance of one in four billion.
    """

    def code(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Codes, starts and ends of all words of a slice of texts, and each text's first word."""
        if len(data) == 0:
            return np.empty(0, np.uint32), *[np.empty(0, np.int64)] * 2, np.zeros(len(offsets), np.int64)
        self._grow(len(data) + 1)
        space = self.space[data]
        # In UTF-8 such characters have three bytes, the first of them E3 to E9.
        single = (data >= 0xE3) & (data <= 0xE9)
        begins = single.copy()
        begins[1:] |= space[:-1]
        begins[3:] |= single[:-3]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins & ~space)
        stops = np.r_[np.flatnonzero(begins | space), len(data)]
        ends = stops[np.searchsorted(stops, starts, side="right")]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.powers[: len(data)], out=sums[1:])
        codes = mix((sums[ends] - sums[starts]) * self.inverses[starts]) >> np.uint64(32)
        return codes.astype(np.uint32), starts, ends, np.searchsorted(starts, offsets)


def _code_words(batches):
    """Texts to the codes of their words, in small batches."""
    coder = WordCoder()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(0)):
            codes, _, _, first = coder.code(data, offsets)
            buffers = [None, pa.py_buffer((first * CODE_BYTES).astype(np.int32)), pa.py_buffer(codes)]
            coded = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            keys = [batch.column(i).slice(row, len(coded)) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([coded, *keys], names=["text", *TEXT_KEY])


def repeated_word_spans(docs: DataFrame, more_than: int = PASSAGE_WORDS, common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """Like :func:`repeated_spans`, for passages of more than ``more_than`` words, in bytes of word codes.

    Neighbouring passages that are each too short do not add up to one that is long enough.
    """
    ship_by_value()
    size = (more_than + 1) * CODE_BYTES
    # The shortest such passage has as many characters as words, if none needs spaces.
    long_enough = _keyed(docs).where(F.col("n_bytes") > more_than)
    return _repeated(long_enough, size, min(ANCHOR_WORDS, more_than) * CODE_BYTES, common_anchor, CODE_BYTES, _code_words)


def word_runs(coder: WordCoder, text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of word codes as runs of the text's bytes, from the first word's start to the last one's end."""
    _, starts, ends, _ = coder.code(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    words = [(-(-start // CODE_BYTES), end // CODE_BYTES) for start, end in runs]
    return [(int(starts[first]), int(ends[last - 1])) for first, last in words if first < last]


def removed_runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by sorted spans."""
    runs: list[tuple[int, int]] = []
    for start, end in spans:
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def without_runs(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in runs)]
    starts = [*(start for start, _ in runs), len(text)]
    return b"".join(text[end:start] for end, start in zip(ends, starts))


def _with_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the spans of each text in a last column, and that column's name."""
    name = next(f"spans{i}" for i in range(len(docs.columns) + 1) if f"spans{i}" not in docs.columns)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    text = F.coalesce("text", F.lit(""))
    rows = rows.select("row", F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("n_bytes"))
    return rows.join(saved_table(spans), TEXT_KEY, "left").select("row.*", F.col("spans").alias(name)), name


def remove_repeated_passages(docs: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """``docs`` without the passages of ``match_bytes`` bytes or more that occur again."""
    return _without_spans(docs, repeated_spans(docs, match_bytes), in_words=False)


def remove_repeated_word_passages(docs: DataFrame, more_than: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without the passages of more than ``more_than`` words that occur again."""
    return _without_spans(docs, repeated_word_spans(docs, more_than), in_words=True)


def _without_spans(docs: DataFrame, spans: DataFrame, in_words: bool) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``, all its occurrences included.

    Characters of which only some bytes are covered go too. ``n_chars``, where there is one,
    is the new length. Rows of which no word is left are dropped; rows without repeated
    passages stay as they are, null texts included. An empty table gives an empty one.
    """
    names = docs.columns
    schema = docs.schema
    text = names.index("text")

    def run(batches):
        coder = WordCoder()
        for batch in batches:
            found = batch.column(len(names)).to_pylist()
            texts, keep = batch.column(text).to_pylist(), np.ones(batch.num_rows, bool)
            touched = [i for i, s in enumerate(found) if s]
            for i in touched:
                whole = texts[i].encode()
                runs = removed_runs([(s["start"], s["end"]) for s in found[i]])
                texts[i] = without_runs(whole, word_runs(coder, whole, runs) if in_words else runs).decode(errors="ignore")
                keep[i] = bool(texts[i].strip())
            columns = [batch.column(i) for i in range(len(names))]
            columns[text] = pa.array(texts, columns[text].type)
            if "n_chars" in names:
                sizes = columns[names.index("n_chars")].to_pylist()
                for i in touched:
                    sizes[i] = len(texts[i])
                columns[names.index("n_chars")] = pa.array(sizes, columns[names.index("n_chars")].type)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep))

    return _with_spans(docs, spans)[0].mapInArrow(run, schema)


def _digest(batches):
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = (text.as_py() or "").encode()
            runs = removed_runs([(s["start"], s["end"]) for s in spans or []])
            kept = without_runs(text, runs)
            removed = len(text) - len(kept)
            rows.append((doc_id, len(text), removed, len(runs), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        columns = list(zip(*rows)) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"],
        )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte passages takes from every document, and the text that is left.

    ``kept_sha256`` is that of all remaining bytes; ``text`` leaves out characters of which only
    some bytes remain.
    """
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("bigint"), "text")
    return _with_spans(docs, repeated_spans(docs))[0].mapInArrow(
        _digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string"
    )
