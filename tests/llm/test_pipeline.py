"""The stages one after another on made-up documents, odd rows included."""

import random

import corpus_pipeline
from jobgov.llm.common import stored


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    said = lambda n=60: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    passage = said(15)
    rows = [(i, said() + (" nastyword nastywords" if i % 5 == 0 else ""), "en", "s", 1) for i in range(300)]
    clean = {r[0] for r in rows if r[0] % 5}
    rows += [(1000, rows[1][1], "en", "s", 1), (1001, said() + " " + passage + " end", "en", "s", 1),
             (1002, "here: token = 'abcdefgh12345678' " + said(), None, None, None), (1003, None, None, None, None),
             (None, said(), None, None, 1), (2, rows[2][1], "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] % 5 == 0)) for r in rows[:300]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        stages.append([r.doc_id for r in docs.collect()])
    toxic, single, fair, safe, encoded = stages
    assert len(clean & set(toxic)) >= 0.99 * len(clean) and len({r[0] for r in rows[:300]} - clean - set(toxic)) >= 57
    assert set(toxic) - set(single) == {1000} and len(single) == len(set(single))
    assert set(single) - set(fair) == {1001} and sorted(map(str, fair)) == sorted(map(str, safe)) == sorted(map(str, encoded))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(encoded)
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
    assert empty.count() == 0


def test_documents_without_an_id_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(2)
    said = lambda n=60: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    passage, clean = said(15), [said(), said()]
    rows = [(i, said() + (" nastyword nastywords" if i % 5 == 0 else "")) for i in range(300)]
    texts = [*clean, clean[0] + " ", said() + " nastyword nastywords", said() + " " + passage + " end"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows + [(None, t) for t in texts]], "doc_id long, text string, lang string").coalesce(1)
    spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        docs = stored(stage(spark, docs, str(tmp_path)))
        left.append(sorted(r.text.strip() for r in docs.where("doc_id is null").collect()))
    assert left == [sorted([*clean, clean[0], texts[4]]), sorted([*clean, texts[4]]), sorted(clean)]


def test_columns_of_any_name_stay_as_they_are(spark, tmp_path):
    rows = [(i, f"text number {i} about something {i * i} else", f"row {i}", f"digest {i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string, digest string")
    spark.createDataFrame([(1, "text number 3 about something 9 else")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        docs = stored(stage(spark, docs, str(tmp_path)))
    assert docs.columns == ["doc_id", "text", "number", "digest"]
    assert sorted(map(tuple, docs.collect())) == [r for r in rows if r[0] != 3]
