"""The classifier on held-out rows; all texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from jobgov.llm import toxicity as operator
from jobgov.llm.toxicity import (DIMENSIONS, FILTERS, PLACES, WIDTHS, Scorer, _best_threshold, features, fit, is_toxic,
                                 learn, score, split, toxicity, train)


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(1, 80))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words) + 1), "nastyword" + rng.choice(["", "s", "ish", "zz"]))
        yield " ".join(words), int(toxic)


def test_learns_words_and_their_beginnings():
    rows = list(texts(800, 1))
    scorer = Scorer(train([t for t, _ in rows], [y for _, y in rows]))
    held_out = list(texts(200, 2))
    assert np.mean([(scorer(t) >= 0.5) == bool(y) for t, y in held_out]) > 0.97
    assert scorer("clean " * 300_000 + "nastywordish") >= 0.5
    assert scorer(None) == scorer("") == scorer(" !?")


def test_threshold_separates_the_classes():
    assert 0.2 < _best_threshold(np.array([0.1, 0.2, 0.3, 0.9]), np.array([0, 0, 1, 1])) < 0.3
    assert _best_threshold(np.array([0.1]), np.array([0])) == 0.5


def test_odd_rows(spark):
    rows = [(i, t, "en" if i % 2 else None, y) for i, (t, y) in enumerate(texts(400, 3))]
    docs = spark.createDataFrame([r[:3] + ("x",) for r in rows] + [(None, None, None, None), (900, "", "en", None)],
                                 "doc_id int, text string, lang string, toxic string")
    labels = spark.createDataFrame([(r[0], r[3], 1) for r in rows] + [(900, None, 1)], "doc_id int, toxic int, lang int")
    got = toxicity(docs, labels, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True))).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    toxic = {r[0]: r[3] for r in rows}
    assert np.mean([r.predicted == toxic[r.doc_id] for r in got if r.doc_id in toxic and r.held_out]) > 0.9
    assert toxicity(docs.limit(0), labels.limit(0), F.lit(False)).count() == 0
    model = fit(docs.drop("toxic").join(labels.select("doc_id", "toxic"), "doc_id"))
    assert score(docs, model).where(is_toxic(model)).count() >= 80


def test_every_labelled_row_is_learned_from(spark, monkeypatch):
    """A word that only one learner meets, whichever that is, changes the model."""
    monkeypatch.setattr(operator, "LEARNER", 150)
    rows = [(i, f"{t} onlyhere{i}", y) for i, (t, y) in enumerate(texts(600, 6))]
    model, new = learn(spark.createDataFrame(rows, "doc_id int, text string, toxic int")), train([], [])
    moved = np.abs(model.embeddings - new.embeddings).sum(1) > 0
    scorer = Scorer(model)
    assert np.mean([(scorer(t) >= 0.5) == bool(y) for t, y in texts(200, 7)]) > 0.95
    own = [moved[features([f"onlyhere{i}"])[0, 0]] for i, _, _ in rows]
    assert {i % 10 for i, m in enumerate(own) if m} == set(range(10))


def test_thresholds_count_rows_of_equal_score():
    scores, toxic, rows = np.array([0.9, 0.4, 0.1]), np.array([5, 3, 0]), np.array([5, 4, 90])
    one_by_one = [(s, i < t) for s, t, n in zip(scores, toxic, rows) for i in range(n)]
    want = _best_threshold(np.array([s for s, _ in one_by_one]), np.array([int(y) for _, y in one_by_one]))
    assert _best_threshold(scores, toxic, rows) == want == 0.25


def plain_score(model, text):
    """The network's answer, one filter and one place at a time."""
    vectors = [sum(model.embeddings[row].astype(float) for row in rows) for rows in features(split(text))]
    total = model.bias
    for w, width in enumerate(WIDTHS):
        for f in range(FILTERS):
            answers = [sum(float(vectors[at + k] @ model.filters[PLACES.index((w, k)), :, f]) for k in range(width))
                       for at in range(len(vectors) - max(WIDTHS) + 1)]
            total += max(max(answers) + model.biases[w, f], 0) * model.weights[w, f]
    return 1 / (1 + np.exp(-total))


def test_scores_equal_a_plain_forward_pass():
    rows = list(texts(200, 4))
    model = train([t for t, _ in rows], [y for _, y in rows], epochs=2)
    scorer = Scorer(model)
    for text in [t for t, _ in rows[:40]] + ["", "one", None]:
        assert abs(scorer(text) - plain_score(model, text)) < 1e-4


def test_first_step_follows_the_slope_of_the_loss():
    """One batch moves every weight against the measured slope of the mean logarithmic loss."""
    rows = [(t, y) for t, y in texts(24, 5)]
    before, after = (train([t for t, _ in rows], [y for _, y in rows], epochs=n) for n in (0, 1))
    double = before._replace(**{n: getattr(before, n).astype(float) for n in ("embeddings", "filters", "biases", "weights")})

    def loss():
        scores = [plain_score(double, t) for t, _ in rows]
        return -np.mean([np.log(s if y else 1 - s) for s, (_, y) in zip(scores, rows)])

    rng = np.random.default_rng(1)
    word = features(["nastyword"])[0, 1]
    places = [("weights", (rng.integers(len(WIDTHS)), rng.integers(FILTERS))) for _ in range(4)]
    places += [("biases", (rng.integers(len(WIDTHS)), rng.integers(FILTERS))) for _ in range(4)]
    places += [("filters", (rng.integers(len(PLACES)), rng.integers(DIMENSIONS), rng.integers(FILTERS))) for _ in range(4)]
    places += [("embeddings", (word, d)) for d in range(3)]
    for name, at in places:
        array, step = getattr(double, name), 1e-5
        value, sides = array[at], []
        for moved in (value + step, value - step):
            array[at] = moved
            sides.append(loss())
        array[at] = value
        slope = (sides[0] - sides[1]) / (2 * step)
        change = float(getattr(after, name)[at]) - float(getattr(before, name)[at])
        assert abs(change + 0.05 * slope / np.sqrt(1e-3 + slope ** 2)) < 1e-3, (name, at)
