"""Near-duplicate groups against comparing all pairs of sets."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from jobgov.llm import minhash


def shingles(text, size=2):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    for (i, a), (j, b) in combinations(sets, 2):
        if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets}


def edited(rng, words, share):
    return [rng.choice("pqrstuvw") * 3 if rng.random() < share else w for w in words]


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    said = lambda n: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
    texts = []
    for share in (0.0, 0.01, 0.04, 0.06, 0.1):  # around the border a few edits decide
        for _ in range(8):
            base = said(rng.choice([3, 12, 80, 200]))
            texts += [base] + [edited(rng, base, share) for _ in range(6)]
    chain = said(60)
    for at in range(0, 60, 3):  # each differs a little from the one before, the ends are far apart
        chain = chain[:at] + said(2) + chain[at + 2:]
        texts.append(chain)
    crowd, shared = said(150), said(70)
    texts += [edited(rng, crowd, 0.01) for _ in range(150)] + [shared + said(40) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(" ".join(t) for t in texts))
    rows += [(2000, None), (2001, ""), (2002, " \t"), (2003, "One"), (2004, "one"), (2005, "one two"), (2006, "ONE\x0btwo  one two")]
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=2)
    assert {tuple(r) for r in got.collect()} == brute(rows)


def test_estimate_follows_the_similarity(spark):
    rng = np.random.default_rng(1)
    rows = []
    for share in (0.0, 0.3, 0.8, 0.95, 1.0):
        for _ in range(40):
            both = rng.integers(0, 1 << 63, round(400 * share), dtype=np.uint64)
            a, b = (np.append(both, rng.integers(0, 1 << 63, (400 - len(both)) // 2, dtype=np.uint64)) for _ in "ab")
            rows.append((share, *(minhash.packed(minhash.minima(s)).tolist() for s in (a, b))))
    table = spark.createDataFrame(rows, "share double, a array<long>, b array<long>")
    for share, mean, off in table.groupBy("share").agg(
            F.avg(minhash.similarity(F.col("a"), F.col("b"))), F.stddev(minhash.similarity(F.col("a"), F.col("b")))).collect():
        equal = share + (1 - share) / 2 ** minhash.BITS
        expected = (equal * (1 - equal) / minhash.HASHES) ** 0.5 / (1 - 2 ** -minhash.BITS)
        assert abs(mean - share) < 0.02 and off <= 1.5 * expected + 1e-9


def test_odd_rows(spark):
    rows = [(5, "a b c", "x"), (5, "a b c", "x"), (3, "A b C", None), (None, "a b c", None), (None, "alone here", None), (7, None, "y")]
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, node string"), size=2)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (5, 2, 3, False), (5, 2, 3, False), (3, 2, 3, True), (None, 2, 3, False), (None, 1, None, False), (7, 0, 7, True)]))
    assert minhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
