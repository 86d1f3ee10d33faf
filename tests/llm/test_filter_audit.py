"""The audit against applying the filters one after another."""

import random
import re
from itertools import permutations

from jobgov.llm import filter_audit


def brute(docs, labels):
    fails = {}
    for i, (doc_id, text, lang) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails[i] = {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""), "D": re.search("[#$%&*|]", text or ""),
            "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == (text or "") for d, t, _ in docs)}.items() if failed}
    good, toxic = ({d for d, *marks in labels if marks[i] == 1 and d is not None} for i in (0, 1))
    out, total = {}, {}
    for part in {lang or "" for *_, lang in docs}:
        mine = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order):
                failing = {i for i in mine if f in fails[i]}
                gone = left & failing
                redundant = failing - left
                left -= gone
                total[part, f] = total.get((part, f), 0) + len(gone)
                out[part, "".join(order), step + 1] = [
                    len(left), len(gone), len(redundant), sum(fails[i] == {f} for i in mine),
                    sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone)]
    return {(*k, *v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order(spark):
    rng = random.Random(8)
    texts = [None, "", "short", "SHOUT " * 300, "x|y " + " ".join(map(str, range(250))), "é Ünï\x0bç " * 120]
    texts += [" ".join(rng.choices(["word", "More", "a#b", *map(str, range(300))], k=rng.choice([150, 230, 400]))) for _ in range(60)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(300)]
    docs += [docs[7], (8, "other text of a repeated id", "en"), (None, docs[3][1], "en"), (None, docs[3][1], "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)] + [(4, 1, 1), (None, 1, 1)]
    got = filter_audit.audit(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                             spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == 4 * 600 - 600 and set(rows) == brute(docs, labels)


def test_no_documents(spark):
    none = filter_audit.audit(spark.createDataFrame([], "doc_id long, text string, lang string, mask int"),
                              spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert none.count() == 0
