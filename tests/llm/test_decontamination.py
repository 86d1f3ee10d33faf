"""Benchmark passages against a search word by word."""

import hashlib
import re

import pytest

from jobgov.llm.decontamination import contamination, find_benchmark_passages

DOCS = "doc_id long, text string, item_id string, term string"


def brute(docs, items, size=10):
    def words(t):
        t = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    out = set()
    for d, text, *_ in docs:
        w, hit, ids = words(text), set(), set()
        for item, t, *_ in items:
            b = words(t)
            n = min(size, len(b))
            for i in range(len(b) - n + 1 if n else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == b[i:i + n]:
                        hit.update(range(j, j + n))
                        ids |= {str(item)} if item is not None else set()
        out.add((d, len(w), len(hit), len(ids),
                 hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return out


def test_matches_a_search_word_by_word(spark):
    long = " ".join(f"w{i}" for i in range(30))
    items = [(1, long), (2, "Ünique! short-item"), (2, "Ünique! short-item"), (10, "a a a a a a a a a a a a"),
             (3, None), (4, "?!"), (None, "lonely words here"), (5, long)]
    docs = [(1, "x " + long.upper() + " y", "c", None), (2, long[:60], None, "t"),
            (3, "so Ünique short ITEM so Ünique short item", None, None), (4, "a " * 50, None, None),
            (5, None, None, None), (6, "", None, None), (7, "lonely words here", None, None),
            (8, "w5 " + " ".join(f"w{i}" for i in range(3, 15)), None, None), (9, "ünique short item", None, None),
            (10, ("filler text " * 3000) + long, None, None)]
    got = contamination(spark.createDataFrame(docs, DOCS),
                        spark.createDataFrame(items, "item_id int, text string"))
    assert {tuple(r)[:6] for r in got.collect()} == brute(docs, items)


def test_changed_word_is_a_proximity_match(spark):
    item = [f"word{i}" for i in range(10)]
    changed = item[:5] + ["other"] + item[6:]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(changed)), (3, "word5 word5")],
                                 "doc_id long, text string")
    rows = {r.doc_id: [m.exact for m in r.matches] for r in find_benchmark_passages(
        docs, spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")).collect()}
    assert rows == {1: [True], 2: [False], 3: []}


def test_edited_passages_are_proximity_matches(spark):
    item = [f"word{i}" for i in range(10)]
    texts = [" ".join(item[:i] + ["other"] + item[i + 1:]) for i in range(10)]
    texts += [" ".join(item[:i] + ["other"] + item[i:]) for i in range(1, 10)]
    texts += [" ".join(item[:i] + item[i + 1:j] + item[j + 1:]) for j in range(10) for i in range(j)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, "word1 word2 and word3 word9")], "doc_id long, text string")
    found = contamination(docs, spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")).collect()
    assert {r.doc_id for r in found if r.n_near_items == 1 and not r.contaminated} == set(range(len(texts)))


def test_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a passage of the test"), (None, "clean"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "passage of the test")], "item_id int, text string")
    assert sorted((r.n_words, r.contaminated) for r in contamination(docs, items).collect()) == [(0, False), (1, False), (5, True)]


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_tables(spark, empty):
    docs = spark.createDataFrame([] if empty == "documents" else [(1, "a b", "", "")], DOCS)
    items = spark.createDataFrame([] if empty == "benchmark" else [(1, "a b")], "item_id int, text string")
    assert [r.contaminated for r in contamination(docs, items).collect()] == [False] * docs.count()


def test_a_filter_on_the_result_splits_no_text(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    found = contamination(docs, spark.createDataFrame([(1, "b c")], "item_id int, text string")).where("contaminated")
    assert "split(" not in found._jdf.queryExecution().optimizedPlan().toString() and found.count() == 1
