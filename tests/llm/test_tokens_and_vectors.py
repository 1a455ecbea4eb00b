"""Encoding, packing, conversations and vector search, against plain Python on small rows.

All texts, chat turns and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickpulse.llm import conversations, nearest_vectors, packing, sampled_segmentations
from clickpulse.llm.tokens import default_tokenizer_path, encode_text, load_encoder

TEXTS = ["", None, "Hello, world!", "  spaces \n\n and\ttabs ", "naïve café 東京 🙂", "<|endoftext|> is text", "don't 12345", "word " * 3000]


def reference_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_tokenizer_files_ids():
    encoder = load_encoder(default_tokenizer_path())
    for text in TEXTS:
        assert encode_text(encoder, text or "") == reference_ids(text)
    assert encode_text(encoder, "one<|endoftext|>two").count(50256) == 1


def test_packing_patterns_fill_sequences():
    rng = random.Random(2)
    counts = Counter(rng.randint(1, 2048) for _ in range(20_000))
    patterns = packing.pack_histogram(dict(counts), 2048)
    placed = Counter()
    for pattern, packs in patterns:
        assert sum(pattern) <= 2048 and packs > 0
        for length in pattern:
            placed[length] += packs
    assert placed == counts
    assert sum(k * n for k, n in counts.items()) >= 0.97 * 2048 * sum(packs for _, packs in patterns)


def test_sampling_many_texts_takes_no_more_memory_than_a_few():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sampled_segmentations.DEFAULT_PIECES)

    def peak(n: int) -> int:
        texts = [" ".join(f"w{100_000 + 1000 * k + i}" for i in range(1000)) for k in range(n)]
        numbers = pa.array(range(n))
        batch = pa.RecordBatch.from_arrays([numbers, pa.array(texts), numbers], names=["doc_id", "text", "seed"])
        tracemalloc.start()
        try:
            for _ in sampled_segmentations._sample(path, 3, True)([batch]):
                pass
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(80) < 1.3 * peak(20)


def test_sampling_without_replacement_has_the_right_odds():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sampled_segmentations.DEFAULT_PIECES)
    lattices = sampled_segmentations.WordLattices(sampled_segmentations.Pieces(path), [b" in"])
    included, chance, runs = Counter(), {}, 3000
    for seed in range(runs):
        for cuts, log_probability, _ in sampled_segmentations.sample_paths(lattices, np.array([0]), seed, 2):
            included[tuple(cuts)] += 1
            chance[tuple(cuts)] = np.exp(log_probability)
    assert sum(chance.values()) == pytest.approx(1, abs=1e-6)
    for path_cuts, p in chance.items():
        expected = p + sum(q * p / (1 - q) for other, q in chance.items() if other != path_cuts)
        assert included[path_cuts] / runs == pytest.approx(expected, abs=0.04)


def test_many_texts_are_sampled_in_as_many_steps_as_a_few(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sampled_segmentations.DEFAULT_PIECES)
    steps, mix = Counter(), sampled_segmentations.mix

    def counted(n):
        def run(values):
            steps[n] += 1
            return mix(values)

        return run

    samples = {}
    for n in (10, 80):
        monkeypatch.setattr(sampled_segmentations, "mix", counted(n))
        texts = [" ".join(f"word{i}x{k}" for k in range(20)) for i in range(n)]
        batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(texts), pa.array(range(n))], names=["doc_id", "text", "seed"])
        samples[n] = pa.Table.from_batches(sampled_segmentations._sample(path, 3, True)([batch])).to_pylist()
    assert steps[80] < 2 * steps[10]
    # A text's samples do not depend on the texts beside it.
    assert len(samples[80]) == 240 and [r["ids"] for r in samples[80][:30]] == [r["ids"] for r in samples[10]]


def test_a_piece_can_lie_anywhere_in_a_long_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sampled_segmentations.DEFAULT_PIECES)
    pieces = sampled_segmentations.Pieces(path)
    words = [b" " + b"information" * 40, b" in", (" " + "東京都の人口" * 300).encode()]
    lattices = sampled_segmentations.WordLattices(pieces, words)
    own = np.array([1, 0, 2, 1])
    for seed in range(10):
        paths = sampled_segmentations.sample_paths(lattices, own, seed, 3)
        assert len({p[0].tobytes() for p in paths}) == 3 and all(np.isfinite(p[1]) and p[1] < 0 for p in paths)
        for cuts, _, _ in paths:
            assert pieces.decode(lattices.ids(own, cuts)).encode() == b"".join(words[w] for w in own)[1:]
    # Only between two repeats does every sample have a cut.
    drawn, _ = lattices.draw(np.zeros(1000, np.int64), np.arange(1000, dtype=np.uint64) << np.uint64(8))
    assert not (np.flatnonzero(drawn.reshape(1000, -1)[:, :-1].all(axis=0)) % len("information")).any()


def test_pieces_are_sought_only_where_one_begins(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sampled_segmentations.DEFAULT_PIECES)
    pieces = sampled_segmentations.Pieces(path)
    find, sought = pieces.find, []
    monkeypatch.setattr(pieces, "find", lambda hashes: sought.append(len(hashes)) or find(hashes))
    word = b" " + b"qzxjvkq" * 200
    sampled_segmentations.WordLattices(pieces, [word])
    # No piece is longer than a few of these letters.
    assert sum(sought) < 5 * len(word)


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    index = nearest_vectors.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
