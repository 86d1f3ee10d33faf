"""Filters against exact n-gram sets, and accuracy on texts kept out of training."""

import random

import numpy as np
from pyspark.sql import functions as F

from jobgov.llm.language_id import build_filters, languages, ngrams, predict

# Invented word parts per language, made up for the test.
PARTS = {"en": ["the", "ing", "th", "and", "wh"], "de": ["sch", "ung", "ßen", "der", "ü"], "xx": ["qo", "zzu", "ник", "vv"]}


def sentence(lang, n=40):
    rng = random.Random(f"{lang}{n}")
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_filters_hold_every_ngram():
    rng = np.random.default_rng(1)
    pairs = [(lang, int(g)) for lang in "abcdefghij" for g in rng.integers(0, 2**32, 500)]
    filters = build_filters(pairs)
    from jobgov.llm.language_id import _places
    for lang, gram in pairs:
        slots = [int(filters.slots[p[0]]) for p in _places(np.array([gram], np.uint32))]
        assert slots[0] & slots[1] & slots[2] & 1 << filters.languages.index(lang)
    assert predict("no evidence", build_filters([])) == ("und", 0.0)


def test_any_number_of_languages():
    known = {f"lang{i:03}": "".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=200)) for i in range(150)}
    filters = build_filters([(lang, int(g)) for lang, text in known.items() for grams in ngrams(text) for g in grams])
    assert [predict(text, filters)[0] for text in known.values()] == list(known)


def test_long_texts_are_read_to_the_end():
    text = "x" * 3_000_000
    assert sum(len(g) for g in ngrams(text)) == len(text) + 1


def test_accuracy_and_odd_rows(spark):
    rows = [(i, sentence(lang, 20 + i), lang, "x") for i in range(60) for lang in PARTS]
    rows += [(1000, None, "en", "x"), (1001, "", None, None), (1002, "12 %% 3 ½ ²", "de", None), (None, sentence("de"), None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score string")
    got = languages(docs, F.coalesce(F.col("doc_id") % 3 == 0, F.lit(True)))
    found = {(r.doc_id, r.lang_pred) for r in got.collect()}
    assert {(i, lang) for i in range(0, 60, 3) for lang in PARTS} <= found
    assert {(1000, "und"), (1001, "und"), (1002, "und"), (None, "de")} <= found
    assert got.count() == len(rows)
    assert languages(docs.limit(0), F.lit(False)).count() == 0


def test_predictions_equal_exact_ngram_sets():
    """The share of a text's n-grams that each language has, without filters."""
    known = {lang: {int(g) for n in (20, 40, 80) for grams in ngrams(sentence(lang, n)) for g in grams} for lang in PARTS}
    filters = build_filters([(lang, g) for lang, grams in known.items() for g in grams])
    rng = random.Random(6)
    for _ in range(300):
        words = [w for lang in PARTS for w in rng.choices(sentence(lang, 80).split(), k=rng.choice([0, 0, 3, 20]))] or ["the"]
        text = " ".join(words)
        counts = {lang: sum(int(g) in grams for part in ngrams(text) for g in part) for lang, grams in known.items()}
        lang, score = predict(text, filters)
        best = max(counts.values())
        assert best - counts[lang] <= 1
        assert abs(score - best / sum(counts.values())) < 0.02
