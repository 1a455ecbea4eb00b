"""Sampled SentencePiece segmentations of whole texts, without repeats, and their decoding.

A text has a lattice of ways to cut it into vocabulary pieces. Gumbel top-k draws k different
paths with the probabilities of sampling without replacement: every path gets its log
probability plus Gumbel noise, and the k largest win. The noise is not drawn path by path.
A set of paths has a known total probability, and so its largest perturbed value can be drawn
first; an A-star search keeps the sets in order of that value, takes the best, draws its best
path, and splits what is left of the set by the first word at which a path differs.

No piece continues past the start of the next word, so the lattice is a chain of small
lattices, each solved once for all places where its word occurs.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.shingles import mix, text_slices
from clickpulse.llm.staging import read_table
from clickpulse.udf_shipping import ship_by_value

DEFAULT_PIECES = "piece_bpe_32k.model"
SAMPLES = 3
# Weight of a character that no piece covers; it is written as its bytes.
RARE = 1e-9
# Added to a piece's merge rank, whose inverse is its weight (Zipf's law).
RANK_OFFSET = 10
# Sets of paths with less probability than this are rounding errors.
LEAST_MASS = 1e-9
# Texts whose words share lattices have about this many bytes.
SAMPLED_BYTES = 1 << 17
# Segmentations decoded at once.
DECODED_ROWS = 500
# Pieces are looked up by so many bits of their hash.
PREFIX_BITS = 18
_HASH_BASE = np.uint64(0x100000001B3)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Vocabulary of a SentencePiece BPE model, looked up by hash of the piece's bytes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes: list[bytes] = []
        self.first_byte = model.piece_to_id("<0x00>")
        ids, ranks = [], []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.bytes.append(bytes([i - self.first_byte]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(model.id_to_piece(i).replace("▁", " ").encode())
                ids.append(i)
                ranks.append(-model.get_score(i))
        whole, beginnings = self._hash_all([self.bytes[i] for i in ids])
        # Hashes of all pieces and of what they begin with, and the places of the pieces among them.
        self.hashes = np.r_[np.unique(beginnings), np.iinfo(np.uint64).max]
        place = np.searchsorted(self.hashes, whole)
        self.ids, self.log_weights = np.full(len(self.hashes), -1), np.full(len(self.hashes), -np.inf)
        ranks = np.array(ranks)
        self.ids[place] = ids
        self.log_weights[place] = -np.log((ranks - ranks.min() + RANK_OFFSET) * np.log(len(ids)))
        # The first place of the hashes that start with the same bits.
        self.first = np.searchsorted(self.hashes, np.arange(1 << PREFIX_BITS, dtype=np.uint64) << np.uint64(64 - PREFIX_BITS))

    @staticmethod
    def _hash_all(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each piece, and those of everything that a piece begins with."""
        data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(piece) for piece in pieces])
        starts, hashes, beginnings = np.cumsum(sizes) - sizes, np.zeros(len(pieces), np.uint64), []
        for length in range(int(sizes.max())):
            own = np.flatnonzero(sizes > length)
            hashes[own] = hashes[own] * _HASH_BASE + data[starts[own] + length] + np.uint64(1)
            beginnings.append(hashes[own])
        return hashes * _SPREAD, np.concatenate(beginnings) * _SPREAD

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` with which some piece begins, and their place in the vocabulary."""
        hashes = hashes * _SPREAD
        place = self.first.take((hashes >> np.uint64(64 - PREFIX_BITS)).view(np.int64))
        known = self.hashes.take(place)
        found, behind = known == hashes, np.flatnonzero(known < hashes)
        while len(behind):
            place[behind] += 1
            known, wanted = self.hashes.take(place.take(behind)), hashes.take(behind)
            found[behind] = known == wanted
            behind = behind.take(np.flatnonzero(known < wanted))
        found = np.flatnonzero(found)
        return found, place.take(found)

    def decode(self, ids) -> str:
        """The text of a segmentation."""
        return b"".join(self.bytes[i] for i in ids if 0 <= i < len(self.bytes))[1:].decode(errors="replace")

    def decode_lists(self, lists: pa.Array) -> pa.Array:
        """The texts of many segmentations; null or unknown ids in a list are skipped."""
        ids = lists.flatten()
        known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.bytes)))
        joined = pa.array(self.bytes, pa.large_binary()).take(pc.if_else(known, ids, None)).fill_null(b"")
        _, offsets, data = joined.buffers()
        starts = np.frombuffer(offsets, np.int64)[joined.offset :]
        data = memoryview(data) if data else b""
        ends = starts[np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]
        texts = (bytes(data[a:b])[1:].decode(errors="replace") for a, b in zip([starts[0], *ends[:-1]], ends))
        return pa.array([text if full else None for text, full in zip(texts, lists.is_valid().to_pylist())], pa.string())


def _word_bounds(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Starts of the words of joined texts, and their end: a word is spaces and what follows them.

    ``texts`` are the starts of the texts and their end.
    """
    space, line = data == 32, data == 10
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[texts] = True
    return np.flatnonzero(cut)


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct words of a slice of texts, and each text as numbers of its words.

    Every text gets a space in front, as the vocabulary expects.
    """
    data = np.insert(data, offsets[:-1], 32)
    texts = offsets + np.arange(len(offsets))
    bounds = _word_bounds(data, texts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
    return words.dictionary, np.split(words.indices.to_numpy().astype(np.int64), np.searchsorted(bounds, texts[1:-1]))


class WordLattices:
    """The lattices of distinct words, laid end to end.

    Probabilities are kept as logarithms, so a word may have any length: a web address or a
    whole text without spaces is one lattice as well.
    """

    def __init__(self, pieces: Pieces, words: pa.Array | list[bytes]):
        words = words if isinstance(words, pa.Array) else pa.array(words, pa.large_binary())
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        data, sizes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
        n = len(data)
        self.pieces, self.data, self.sizes = pieces, data, sizes
        self.starts = np.cumsum(sizes) - sizes
        room = np.repeat(self.starts + sizes, sizes) - np.arange(n)
        matches = []
        inside, hashes, values = np.arange(n), np.zeros(n, np.uint64), data.astype(np.uint64) + np.uint64(1)
        length = 0
        while len(inside):
            length += 1
            hashes = hashes * _HASH_BASE + values.take(inside + (length - 1))
            found, place = pieces.find(hashes)
            inside, hashes = inside.take(found), hashes.take(found)
            whole = np.flatnonzero(pieces.ids.take(place) >= 0)
            if len(whole):
                matches.append((length, inside.take(whole), place.take(whole)))
            more = np.flatnonzero(room.take(inside) > length)
            inside, hashes = inside.take(more), hashes.take(more)
        longest = max([4, *(length for length, _, _ in matches)])
        # Positions count word ends too, so word w's byte p is at base[w] + p.
        self.base = self.starts + np.arange(len(words))
        # While all words are solved together, the same byte of all words lies side by side, longest
        # word first: cell says where. The words that go on are then the first ones of each stretch.
        order = np.argsort(-sizes, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        going_on = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0)) + 1), side="right")
        stretch = np.cumsum(going_on) - going_on
        word = np.repeat(np.arange(len(words)), sizes + 1)
        self.cell = stretch[np.arange(n + len(words)) - self.base[word]] + rank[word]
        cell = self.cell[np.arange(n) + np.repeat(np.arange(len(words)), sizes)]
        # Id and log weight of the piece of each length that starts at each byte.
        self.piece = np.full((longest + 1, n + 1), -1, dtype=np.int32)
        self.log_weight = np.full((longest + 1, n + len(words)), -np.inf)
        for length, at, place in matches:
            self.piece[length][at] = pieces.ids.take(place)
            self.log_weight[length][cell.take(at)] = pieces.log_weights.take(place)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        character = 1 + (data[lead] >= 0xC0) + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        bare = self.piece[character, lead] < 0
        self.log_weight[character[bare], cell[lead[bare]]] = np.log(RARE)
        # Log of the total weight of all paths from a word's start to each byte.
        log_total = np.full(n + len(words), -np.inf)
        log_total[: len(words)] = 0
        # Chances that the last piece before each byte is at most so long.
        self.reach = np.zeros((longest + 1, n + len(words)))
        for end in range(1, len(going_on)):
            count, own = going_on[end], slice(stretch[end], stretch[end] + going_on[end])
            logs = self.reach[1 : min(end, longest) + 1, own]
            for length, row in enumerate(logs, start=1):
                first = stretch[end - length]
                np.add(log_total[first : first + count], self.log_weight[length, first : first + count], out=row)
            top = logs.max(axis=0)
            # Inside a character no piece ends.
            ends = np.isfinite(top)
            top[~ends] = 0
            logs -= top
            np.cumsum(np.exp(logs, out=logs), axis=0, out=logs)
            total = np.where(ends, logs[-1], 1)
            log_total[own] = np.where(ends, top + np.log(total), -np.inf)
            logs /= total
            self.reach[end + 1 :, own] = 1
        self.log_total = log_total[self.cell]
        # Chance that a word is cut at all, and the log weight of the word as one piece.
        one = np.minimum(sizes, longest)
        self.cut_chance = np.where(sizes <= longest, self.reach[one - 1, self.cell[self.base + sizes]], np.inf)
        self.uncut_log = self.log_weight[one, self.cell[self.base]] - self.log_total[self.base + sizes]

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path for each word: the bytes of the words after which it cuts, log probability per word."""
        sizes = self.sizes[words]
        last = np.cumsum(sizes) - 1
        cuts = np.zeros(int(sizes.sum()), dtype=bool)
        cuts[last] = True
        # Most words are one piece, which a single comparison tells.
        logs = self.uncut_log[words]
        share = (mix(seeds + np.uint64(1)) >> np.uint64(11)) * (2.0**-53)
        active = np.flatnonzero(share < self.cut_chance[words])
        share, seeds, base, end = share[active], seeds[active], self.base[words[active]], sizes[active]
        # From places in the lattices to the bytes before them.
        moved = last[active] - end - base
        place = base + end
        log = -self.log_total[place]
        cell = self.cell[place]
        step = 1
        while len(active):
            cuts[place + moved] = True
            length = np.ones(len(active), np.int16)
            for reach in self.reach[1:-1]:
                length += reach.take(cell) <= share
            length = length.astype(np.int64)
            place -= length
            cell = self.cell.take(place)
            log += self.log_weight.ravel().take(length * self.log_weight.shape[1] + cell)
            logs[active] = log
            step += 1
            more = np.flatnonzero(place > base)
            active, base, place, moved, cell, log, seeds = (v.take(more) for v in (active, base, place, moved, cell, log, seeds))
            share = (mix(seeds + np.uint64(step)) >> np.uint64(11)) * (2.0**-53)
        # Rounding can leave the only path of a word with slightly more than all probability.
        return cuts, np.minimum(logs, 0)

    def draw_other(self, word: int, taken: dict[int, float], uniforms: list[float]) -> tuple[np.ndarray, float]:
        """Like :meth:`draw` for one word, but a path that is not in ``taken``.

        ``taken`` maps paths, as numbers whose bit p is the cut after byte p, to their log probability.
        """
        base, end = int(self.base[word]), int(self.sizes[word])
        cuts = np.zeros(end, dtype=bool)
        cell = self.cell[base + end]
        whole = float(self.log_total[base + end])
        weight, step = 0.0, 0
        # The taken paths that share the pieces chosen so far.
        rivals = dict(taken)
        while end:
            cuts[end - 1] = True
            # Chances of the next piece, and of each rival, among the paths that share the pieces chosen so far.
            reach = self.reach[:, cell].tolist()
            mass = [upper - lower for lower, upper in zip(reach, reach[1:])]
            shared = weight + float(self.log_total[base + end]) - whole
            next_length = {}
            for other, log_probability in rivals.items():
                next_length[other] = end - (other & ((1 << (end - 1)) - 1)).bit_length()
                mass[next_length[other] - 1] -= math.exp(min(log_probability - shared, 0.0))
            reach = list(accumulate(max(chance, 0.0) for chance in mass))
            length = bisect_right(reach, uniforms[step] * reach[-1]) + 1
            if length > min(end, len(mass)):
                length = mass.index(max(mass)) + 1
            rivals = {other: p for other, p in rivals.items() if next_length[other] == length}
            end -= length
            cell = self.cell[base + end]
            weight += float(self.log_weight[length, cell])
            step += 1
        return cuts, float(min(weight - whole, 0.0))

    def ids(self, words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Piece ids of the paths with these cuts, joined."""
        return self.ids_and_ends(words, cuts)[0]

    def ids_and_ends(self, words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`ids`, and the byte of the joined words at which each id's piece ends."""
        end = np.flatnonzero(cuts) + 1
        length = np.diff(end, prepend=0)
        sizes = self.sizes[words]
        # From places in the text to places in the distinct words.
        moved = self.starts[words] - (np.cumsum(sizes) - sizes)
        at = end - length + np.repeat(moved, sizes)[end - 1]
        ids = self.piece[length, at]
        bare = np.flatnonzero(ids < 0)
        # Most characters without a piece are a single byte.
        ids[bare] = self.data[at[bare]] + self.pieces.first_byte
        bare = bare[length[bare] > 1]
        if not len(bare):
            return ids, end
        ids[bare] = -1
        bare = ids < 0
        copies = np.where(bare, length, 1)
        out = np.repeat(ids, copies)
        place = np.arange(len(out)) - np.repeat(np.cumsum(copies) - copies, copies)
        spelled = out < 0
        out[spelled] = self.data[(np.repeat(at, copies) + place)[spelled]] + self.pieces.first_byte
        return out, np.repeat(end, copies)


def _path_number(cuts: np.ndarray) -> int:
    return int.from_bytes(np.packbits(cuts, bitorder="little").tobytes(), "little")


def _gumbel_below(top: np.ndarray, location: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Largest perturbed values of sets with log mass ``location``, given that none exceeds its ``top``."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        value = location - np.log(np.exp(location - top) - np.log(uniform))
    return np.where(np.isfinite(location), value, -np.inf)


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return (mix(seeds) >> np.uint64(11)) * 2.0**-53


class PathSampler:
    """Draws up to ``k`` different paths of each of many texts, all texts at once.

    ``cuts`` holds, for each draw, the paths of all texts laid end to end. Text ``t`` has
    ``counts[t]`` paths, with log probabilities ``totals[:, t]`` and chances ``inclusion[:, t]``
    of being among the ``k``, given the best perturbed value left outside. A text with fewer
    paths gives them all, each with probability 1.
    """

    def __init__(self, lattices: WordLattices, texts: list[np.ndarray], keys: list[int], k: int):
        self.words = np.concatenate(texts)
        ends = np.cumsum([len(words) for words in texts])
        firsts = np.r_[0, ends[:-1]]
        spans = [slice(a, b) for a, b in zip(firsts.tolist(), ends.tolist())]
        owner = np.repeat(np.arange(len(texts)), ends - firsts)
        sizes = lattices.sizes[self.words]
        first_byte = np.cumsum(sizes) - sizes
        self.byte_ends = first_byte[ends - 1] + sizes[ends - 1]
        salts = mix(np.array([key % (1 << 64) for key in keys], np.uint64))
        places = (np.arange(len(owner)) - firsts[owner]).astype(np.uint64) + salts[owner]
        seeds = lambda draw, at=slice(None): mix(places[at] + np.uint64(draw << 40)) << np.uint64(8)
        uniforms = lambda draw, at=slice(None): _uniform(seeds(draw, at)) + 2.0**-54

        cuts, logs = lattices.draw(self.words, seeds(0))
        # The largest value over all paths of a text, whose total probability is 1.
        best = -np.log(-np.log(uniforms(1, firsts)))
        self.cuts, all_logs, sets, splits, taken = [], [], [], [], []
        split, rivals = firsts, [{} for _ in texts]
        self.counts = np.zeros(len(texts), np.int64)
        active = np.ones(len(texts), bool)
        draws = 2
        while True:
            self.cuts.append(cuts)
            all_logs.append(logs)
            splits.append(split)
            taken.append(rivals)
            self.counts[active] += 1
            # What is left of a path's set: paths that first differ from it at word i.
            before = np.empty(len(logs))
            for span in spans:
                np.add.accumulate(logs[span], out=before[span])
            before -= logs
            mass = -np.expm1(logs)
            for t in np.flatnonzero(active):
                if rivals[t]:
                    mass[split[t]] -= sum(map(np.exp, rivals[t].values()))
            location = np.where(mass > LEAST_MASS, before + np.log(np.maximum(mass, LEAST_MASS)), -np.inf)
            location[(np.arange(len(owner)) < split[owner]) | ~active[owner]] = -np.inf
            sets.append(_gumbel_below(best[owner], location, uniforms(draws)))
            draws += 1
            tops = np.array([np.maximum.reduceat(values, firsts) for values in sets])
            source = tops.argmax(axis=0)
            best = np.where(active, tops.max(axis=0), best)
            active &= best > -np.inf
            if len(sets) == k or not active.any():
                break
            # The best set of each text is split by the first word at which its paths differ.
            split = firsts.copy()
            rivals = [{} for _ in texts]
            chosen = np.flatnonzero(active)
            for t in chosen:
                s = source[t]
                at = split[t] = firsts[t] + sets[s][spans[t]].argmax()
                sets[s][at] = -np.inf
                own = _path_number(self.cuts[s][first_byte[at] : first_byte[at] + sizes[at]])
                rivals[t] = {own: float(all_logs[s][at])} | (taken[s][t] if at == splits[s][t] else {})
            logs, cuts = np.empty_like(logs), np.empty_like(cuts)
            for s, span, a, b in zip(source.tolist(), spans, [0, *self.byte_ends[:-1].tolist()], self.byte_ends.tolist()):
                logs[span], cuts[a:b] = all_logs[s][span], self.cuts[s][a:b]
            redrawn = active[owner] & (np.arange(len(owner)) >= split[owner])
            cuts[np.repeat(redrawn, sizes)], logs[redrawn] = lattices.draw(self.words[redrawn], seeds(draws, redrawn))
            at = split[chosen]
            steps = np.concatenate([np.arange(size, dtype=np.uint64) for size in sizes[at]])
            shares = _uniform(steps + np.repeat(seeds(draws + 1, at), sizes[at]))
            shares = np.split(shares, np.cumsum(sizes[at])[:-1])
            for t, word, share in zip(chosen, at, shares):
                own_cuts, logs[word] = lattices.draw_other(self.words[word], rivals[t], share.tolist())
                cuts[first_byte[word] : first_byte[word] + sizes[word]] = own_cuts
            draws += 2
        self.totals = np.array([[logs[span].sum() for span in spans] for logs in all_logs])
        self.inclusion = -np.expm1(-np.exp(np.minimum(self.totals - best, 700.0)))


def sample_paths(lattices: WordLattices, words: np.ndarray, key: int, k: int) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``k`` different paths of a text: its cuts, log probability, inclusion probability."""
    found = PathSampler(lattices, [words], [key], k)
    return [(found.cuts[i], float(found.totals[i, 0]), float(found.inclusion[i, 0])) for i in range(found.counts[0])]


def _sample_slice(pieces: Pieces, data: np.ndarray, offsets: np.ndarray, doc_ids: list, seeds: list[int], k: int, with_ids: bool) -> pa.RecordBatch:
    """The samples of a slice of texts. Nothing else of it stays in memory for the next slice."""
    distinct, texts = _distinct_words(data, offsets)
    lattices = WordLattices(pieces, distinct)
    found = PathSampler(lattices, texts, seeds, k)
    samples = []
    for cuts in found.cuts:
        joined, ends = lattices.ids_and_ends(found.words, cuts)
        samples.append(np.split(joined, np.searchsorted(ends, found.byte_ends[:-1], side="right")))
    rows, ids = [], []
    for t, doc_id in enumerate(doc_ids):
        for i in range(found.counts[t]):
            own = samples[i][t]
            rows.append((doc_id, i + 1, len(own), zlib.crc32(own.astype("<u4").tobytes()), found.totals[i, t], found.inclusion[i, t]))
            ids.append(own)
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    names = ["doc_id", "sample", "n_pieces", "ids_crc32", "log_probability", "inclusion"]
    if with_ids:
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32())))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names=names)


def _sample(path: str, k: int, with_ids: bool):
    def run(batches):
        pieces = Pieces(path)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SAMPLED_BYTES):
                doc_ids, seeds = (batch.column(i).slice(row, len(offsets) - 1).to_pylist() for i in (0, 2))
                yield _sample_slice(pieces, data, offsets, doc_ids, seeds, k, with_ids)

    return run


def sample_segmentations(docs: DataFrame, model_path: str, k: int = SAMPLES, with_ids: bool = True) -> DataFrame:
    """Up to ``k`` different segmentations of every text, most favoured first.

    Returns ``doc_id, sample`` (from 1), ``n_pieces, ids_crc32, log_probability, inclusion``
    and with ``with_ids`` the piece ``ids``. The noise depends on ``doc_id`` and text alone,
    so a repeated run or row gives the same samples. A null text is an empty one, which has a
    single segmentation.
    """
    ship_by_value()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64("doc_id", text).alias("seed"))
    schema = "doc_id bigint, sample int, n_pieces bigint, ids_crc32 bigint, log_probability double, inclusion double"
    return keyed.mapInArrow(_sample(model_path, k, with_ids), schema + (", ids array<int>" if with_ids else ""))


def decode_segmentations(segmentations: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text that the piece ids in the column ``ids`` stand for.

    Null ids give a null text and no ids an empty one. Null or unknown ids in a list are
    skipped, and bytes that form no character become U+FFFD.
    """
    ship_by_value()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(model_path)
        for lists in batches:
            for i in range(0, len(lists), DECODED_ROWS):
                yield pieces.decode_lists(lists.slice(i, DECODED_ROWS))

    return segmentations.withColumn(text, decoded(F.col(ids)))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three sampled segmentations of every document: their ids with a checksum, and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES)
    return decode_segmentations(sample_segmentations(read_table(spark, data_dir, "documents"), path), path)
