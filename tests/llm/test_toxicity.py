"""The toxicity lexicon: folding, matching against a plain search, learning. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from clickpulse.llm import toxicity


def test_disguised_words_fold_to_the_same_word():
    forms = ["clown", "CLOWN", "c1own", "сlоwn", "c​lown", "cl̶own", "ｃｌｏｗｎ", "cl0wn,"]
    assert {tuple(toxicity.folded_words(f)) for f in forms} == {("ciown",)}
    assert toxicity.folded_words("Ïdée – one-two\n") == ["ïdée", "one", "two"]
    assert toxicity.folded_words(None) == toxicity.folded_words(" \n") == []


def plain_hits(lexicon: toxicity.Lexicon, words: list[str]) -> list[int]:
    """Words that begin with an entry, or are one, and stand in no exception phrase."""
    found = []
    for i, word in enumerate(words):
        for entry in lexicon.entries:
            around = {" ".join(words[max(i - 1, 0) : i + 1]), " ".join(words[i : i + 2])}
            if (word + " ").startswith(entry) and not around & lexicon.exceptions:
                found.append(i)
    return sorted(found)


def test_hits_match_a_plain_search():
    rng = random.Random(5)
    lexicon = toxicity.Lexicon({"ab": 2.0, "ba ": 1.0, "bbb ": 3.0, "cab": 1.5}, {"aba c", "c ba", "ba ba"})
    machine = lexicon.automaton()
    for _ in range(300):
        words = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 30))]
        text = f" {' '.join(words)} "
        starts = [len(" ".join(words[:i])) + (i > 0) for i in range(len(words))]
        assert sorted(s for s, _ in toxicity.find_hits(machine, text)) == [starts[i] for i in plain_hits(lexicon, words)]
    empty = toxicity.Lexicon({})
    assert toxicity.measure(empty.automaton(), pa.array(["some text", None, ""])).tolist() == [[0, 0, 2], [0, 0, 0], [0, 0, 0]]
