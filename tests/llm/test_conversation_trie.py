"""The conversation trie against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from panelwright.llm import conversation_trie
from panelwright.llm.queries import shared_beginnings


def plain_trie(threads: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node as the query returns it."""
    members: dict[tuple, list[int]] = {}
    for i, turns in threads.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    words = {k: len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0 for k in members}
    children = {k: [c for c in members if len(c) == len(k) + 1 and c[: len(k)] == k] for k in members}
    found = set()
    for k, convs in members.items():
        below = [u for u in members if u[: len(k)] == k]
        ends = ",".join(map(str, sorted(i for i in convs if len(threads[i]) == len(k))))
        found.add((
            min(convs), len(k), min(members[k[:-1]]) if k else None, len(convs), len(children[k]), sum(not children[u] for u in below),
            sum((len(members[u]) - 1) * words[u] for u in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def test_trie_matches_plain_python(spark):
    random = np.random.default_rng(4)
    threads = {}
    for i in range(60):
        start = threads[int(random.integers(0, i))] if i and random.random() < 0.8 else []
        threads[i] = start[: int(random.integers(0, 12))] + [(("user", "assistant")[int(random.integers(2))], " ".join("a b\tc".split()[: int(random.integers(0, 4))])) for _ in range(int(random.integers(0, 4)))]
    threads |= {100: [], 101: threads[3], 102: threads[3], 103: [("user", f"turn {k}") for k in range(700)], 104: [("user", f"turn {k}") for k in range(650)]}
    rows = [(i, k if k else None, role or None, text or None, "x") for i, turns in threads.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in threads], "conv_id long")
    # Small partitions stay apart here, so that conversations cross their borders.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = shared_beginnings(turns, ids).collect()
        assert conversation_trie.beginnings(conversation_trie.running_sums(turns))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(x) for x in found} == plain_trie(threads) and len(found) == len({tuple(x) for x in found})
    assert shared_beginnings(turns.limit(0), ids.limit(0)).count() == 0
    assert shared_beginnings(turns.limit(0), ids).count() == 1
