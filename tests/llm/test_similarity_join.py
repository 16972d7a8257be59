"""The exact similarity join against all pairs. All texts are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from panelwright.llm.similarity_join import segment_keys, similarity_join


def components(texts: dict, size: int, threshold: int) -> dict:
    """The smallest id connected with each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    least = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def edited(random, words: list[str], changes: int) -> str:
    words = list(words)
    for k in random.choice(len(words), min(changes, len(words)), replace=False):
        words[k] = f"new{random.integers(10**6)}"
    return " ".join(words)


def test_alike_sets_share_a_key_that_is_looked_at():
    random = np.random.default_rng(5)
    for trial in range(3000):
        n = int(random.integers(1, 400 if trial % 3 else 14))
        union = np.unique(random.integers(0, 2**64, n, dtype=np.uint64))
        alone = random.permutation(len(union))[: len(union) // 5]
        cut = int(random.integers(0, len(alone) + 1))
        a, b = np.delete(union, alone[:cut]), np.delete(union, alone[cut:])
        keys = [{(place, int(k)): spare for found, place, spare in segment_keys(x, 80) for k in found} for x in (a, b)]
        shared = keys[0].keys() & keys[1].keys()
        enough = []
        for own in keys:
            for place in {p for p, _ in own}:
                spare = next(s for (p, _), s in own.items() if p == place)
                enough.append(spare >= 0 and sum(p == place for p, _ in shared) > spare)
        assert any(enough)


def test_join_matches_all_pairs(spark):
    random = np.random.default_rng(6)
    texts, passage = {}, [f"p{k}" for k in range(60)]
    for group in range(14):
        words = [f"g{group}w{k}" for k in random.integers(0, 300, int(random.integers(3, 160)))] + (passage if group % 3 == 0 else [])
        for _ in range(9):
            texts[len(texts)] = edited(random, words, int(random.integers(0, 5)))
    chain = [f"c{k}" for k in range(200)]
    for step in range(12):
        texts[300 + step] = " ".join(chain[6 * step : 6 * step + 120])
    texts |= {400: None, 401: "", 402: " \n\t", 403: "Solo", 404: "solo", 405: "two words", 406: "word " * 5000, 407: " ".join(f"long{k}" for k in range(20_000)), 408: " ".join(f"long{k}" for k in range(100, 20_000))}
    rows = [(i, t, "x") for i, t in texts.items()] + [(403, "Solo", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = similarity_join(table).collect()
    assert len(found) == len(rows)
    assert {x.doc_id: x.component_id for x in found} == components(texts, 5, 80)
    loose = similarity_join(table, shingle_size=2, threshold=50).collect()
    assert {x.doc_id: x.component_id for x in loose} == components(texts, 2, 50)
    assert similarity_join(table.limit(0)).count() == 0
