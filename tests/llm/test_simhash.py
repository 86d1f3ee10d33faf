"""Fingerprints bit by bit, and groups against comparing all pairs."""

import random
from itertools import combinations

import pytest
import xxhash

from jobgov.llm.simhash import covering_masks, fingerprint, links, near_duplicate_groups
from jobgov.operators.graph import connected_components


def groups_of(marks, radius):
    group = {m: m for m in marks}
    for a, b in combinations(sorted(marks), 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= radius and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {m: low if g == high else g for m, g in group.items()}
    return group


@pytest.mark.parametrize("text", ["", None, " \t", "One", "a b", "A b\x0bc  d e é", "x " * 70_000, "a b c a b c a b"])
def test_fingerprint_counts_every_bit(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(len(words) - 2, 1))] if words else []
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % 2**64 == want


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_near_pair_is_in_one_component(spark, radius):
    assert all(any(not m & (1 << a | 1 << b if radius > 1 else 1 << a) for m in covering_masks(radius))
               for a, b in combinations(range(64), 2))
    rng = random.Random(radius)
    marks = {rng.getrandbits(63) for _ in range(30)} | {0, 1, -1}
    for m in list(marks):
        for _ in range(6):
            m ^= sum({1 << rng.randrange(63) for _ in range(rng.randint(1, radius + 2))})
            marks.add(m)
    rows = spark.createDataFrame([(m, m) for m in marks], "fingerprint long, node long")
    got = {r.node: r.component for r in connected_components(links(rows, radius)).collect()}
    assert {m: got.get(m, m) for m in marks} == groups_of(marks, radius)


def test_odd_rows(spark):
    rows = [(5, None, "n"), (3, "", "n"), (9, "same text here now", None), (9, "same text here now", None),
            (7, "Same TEXT\there now", "q"), (None, "same text here now", None), (None, "alone", None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in got.collect()))) == sorted(map(str, [
        (3, 3), (5, 3), (7, 7), (9, 7), (9, 7), (None, 7), (None, None)]))
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
