"""The set join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from marketstar.llm.components import components
from marketstar.llm.set_join import FIRM_APART, FIRM_BLOCKS, light_limit, most_apart, signatures, similar_groups, size_classes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, width, percent):
    """Every document's set size and smallest reachable id, from all pairs."""
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {(i, len(sets[i]), root[i]) for i in ids}


def made_up_rows():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(160)]
    rows = [" ".join(base)] * 3
    for _ in range(90):  # near copies, from one edit to so many that no link is left
        copy = list(base)
        for _ in range(rng.choice([1, 1, 2, 2, 3, 4, 5, 8])):
            copy[rng.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    for n in range(1, 45):  # small sets around the size where the method changes
        short = [word() for _ in range(n)]
        rows += [" ".join(short), " ".join(short + [word()]), " ".join(short[1:]), " ".join(short).upper()]
    line = " ".join(word() for _ in range(30))  # a line that unrelated documents share
    rows += [line + " " + " ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(30)]
    rows += [None, "", " \n\t", "one", "ONE", "one two", "ÀB cd ef gh", "àb cd ef gh"]
    return list(enumerate(rows, start=5))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert set(map(tuple, similar_groups(docs, width=width, percent=percent).collect())) == expected(rows, width, percent)


def test_odd_rows(spark):
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (None, "a b c d e", None), (2, "A B C D E", "y"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (None, 1, None)]
    assert similar_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_signatures(percent):
    rng = np.random.default_rng(3)
    bounds = size_classes(percent)
    for n in [*range(1, 60), 200, 500]:
        for _ in range(6):
            a = rng.integers(0, 2**63, n, dtype=np.uint64)
            less = rng.integers(0, n - -(-n * percent // 100) + 1)
            b = np.concatenate((a[less:], rng.integers(0, 2**63, max(0, less // 3), dtype=np.uint64)))
            a, b = np.unique(a), np.unique(b)
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                shared = set(signatures(a, percent, bounds)) & set(signatures(b, percent, bounds))
                firm = most_apart(max(len(a), len(b)), percent) >= FIRM_APART
                assert len(shared) >= (FIRM_BLOCKS if firm else 1)
    assert light_limit(percent) == bounds[0]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(2, 41)} | {k: 100 for k in range(101, 130)} | {201: 200}
