import random
from itertools import combinations

import pytest

from talad.llm import spot_signatures

WORDS = ["the", "of", "and", *("".join(random.Random(i).choices("abcdefghij", k=5)) for i in range(200))]


def edited(seed, changes):
    """A made-up text with some words replaced."""
    words = random.Random(seed).choices(WORDS, k=20 + seed * 7)
    for i in range(changes):
        words[random.Random(seed * 100 + i).randrange(len(words))] = f"new{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("at_least", [0.5, 0.8, 1.0])
def test_search_finds_the_pairs_of_a_full_comparison(rows, at_least):
    texts = [edited(seed, changes) for seed in range(12) for changes in range(6)] + ["", None, "the", edited(3, 0), edited(3, 0)]
    classes = spot_signatures.text_classes(rows(list(enumerate(texts)))).collect()
    assert sum(c["members"] for c in classes) == len(texts)
    sets = {c["fingerprint"]: {c["fingerprint"][i : i + 8] for i in range(0, len(c["fingerprint"]), 8)} for c in classes}
    want = {frozenset(p) for p in combinations(sets, 2) if len(sets[p[0]] & sets[p[1]]) >= at_least * len(sets[p[0]] | sets[p[1]])}
    found = spot_signatures.similar_classes(spot_signatures.text_classes(rows(list(enumerate(texts)))), at_least).collect()
    assert len(found) == len(want) and {frozenset((r["left"], r["right"])) for r in found} == want


def test_no_texts_no_pairs(rows):
    assert spot_signatures.similar_classes(spot_signatures.text_classes(rows([]))).count() == 0
