"""Operators on single texts and their groups, against plain Python on small rows.

All texts are made up for the tests, personal data and junk included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm import near_duplicates
from clickpulse.llm.merge_runs import merge_front_coded, shared_prefixes
from clickpulse.llm.shingles import WordHasher, shingle_sets, text_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, score double"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple]:
    """Ids and texts with copies, near copies, shared passages, nulls, empties and one long text."""
    rng = random.Random(3)
    base = words(rng, 150)
    near = [base[:i] + words(rng, 1) + base[i + 1 :] for i in (10, 60, 140)]
    passage = " ".join(words(rng, 90))
    texts = [" ".join(w) for w in (base, base, *near)]
    texts += [f"{' '.join(words(rng, 30))} {passage} {' '.join(words(rng, 40))}" for _ in range(4)]
    texts += ["", None, "one", "ONE", "two words", "\t\n ", "x" * 900, " ".join(words(rng, 6000)), "é" * 500]
    texts += [" ".join(words(rng, n)) for n in (60, 70, 80, 400)]
    rows = [(i * 3 + 1, text) for i, text in enumerate(texts)]
    # A repeated row, a repeated id with another text, and null ids.
    return [*rows, rows[2], (rows[3][0], texts[-1]), (None, texts[0]), (None, None)]


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))) if tokens else frozenset()


def test_shingle_sets_match_python(odd_texts):
    texts = [t for _, t in odd_texts]
    hasher, sizes = WordHasher(), []
    for _, data, offsets in text_slices(pa.array(texts), 5000):
        sizes += np.diff(shingle_sets(*hasher.words(data, offsets), 3)[1]).tolist()
    assert sizes == [len(shingles(t, 3)) for t in texts]


def test_sketching_takes_little_more_memory_than_its_table():
    texts = pa.array([" ".join(f"w{i * k % 9973}" for i in range(2000)) for k in range(1, 40)])
    numbers = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([numbers, texts, numbers], names=["id", "text", "row_hash"])
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in near_duplicates._sketch(5, near_duplicates.band_count(80))([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 2 * (4 << near_duplicates.TABLE_BITS)


def repeated_bytes(texts: list[bytes], size: int) -> list[np.ndarray]:
    uses = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    covered = []
    for text in texts:
        mask = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if uses[text[i : i + size]] > 1:
                mask[i : i + size] = True
        covered.append(mask)
    return covered


def test_merged_runs_are_sorted_with_right_prefixes():
    rng = random.Random(8)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(1, 12))) for _ in range(500)]
    runs = [sorted(strings[i::7]) for i in range(7)]
    coded = []
    for run in runs:
        shared = shared_prefixes(run, 12)
        coded.append((shared, [s[k:] for s, k in zip(run, shared)]))
    merged = list(merge_front_coded(coded))
    assert [s for _, _, s in merged] == sorted(strings)
    for (_, _, before), (_, common, string) in zip(merged, merged[1:]):
        assert common == len(os.path.commonprefix([before, string]))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                spans.append((kind, match.start(), match.end()))
    return spans


def plain_counts(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(tokens, tokens[1:], tokens[2:]))
    uses = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
