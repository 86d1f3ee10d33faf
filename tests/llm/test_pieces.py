"""Ids against the sentencepiece library, and exact round trips."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from jobgov.llm.pieces import Codec, chunks, decode, encode, encoded_and_checked
from jobgov.llm.queries import vocabulary

PARTS = ["a", "the", " ", "  ", "\n", "\t", "é", "𝄞", "中文", "ing", " w", "　", "\x00", ".", "12", "<s>", "</s>"]


@pytest.fixture(scope="module")
def model():
    return vocabulary()


def test_ids_are_those_of_the_library(model):
    rng, codec, library = random.Random(2), Codec(model), SentencePieceProcessor(model_proto=model)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 15)))
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text), text
        assert codec.decode(ids) == text
        assert [i for n, part in enumerate(chunks(text, 3)) for i in codec.encode(part, n == 0).tolist()] == ids
    assert codec.decode(codec.encode("▁ a▁b ▁▁").tolist()) == "▁ a▁b ▁▁"


def test_long_documents_are_joined_from_chunks(spark, model):
    rng = random.Random(3)
    long = "".join(rng.choices(PARTS, k=5000))
    rows = [(1, long, 1), (1, long, 1), (2, "short one", 1), (3, None, 1), (4, "", 1), (None, long + "x", 1), (5, "y" * 9000, 1)]
    ids = encode(spark.createDataFrame(rows, "doc_id int, text string, chunk int"), model, size=700)
    got = [(r.doc_id, r.text) for r in decode(ids, model).collect()]
    assert sorted(got, key=str) == sorted([(d, t or "") for d, t, _ in rows], key=str)
    codec = Codec(model)
    assert {tuple(r.token_ids) for r in ids.where("doc_id = 1").collect()} == {tuple(codec.encode(long).tolist())}
    assert encode(spark.createDataFrame([], "doc_id int, text string"), model).count() == 0


def test_ids_are_checked_in_the_process_that_encodes(spark, model):
    rows = [(1, "short  one\n", 1), (2, None, 1), (3, "", 1), (4, "a long one " * 90, 1), (4, "a long one " * 90, 1)]
    got = encoded_and_checked(spark.createDataFrame(rows, "doc_id int, text string, chunk int"), model, size=700)
    codec = Codec(model)
    expected = [(d, codec.encode(t or "").tolist(), len(codec.encode(t or "")), sha256((t or "").encode()).hexdigest()) for d, t, _ in rows]
    assert sorted(map(tuple, got.collect())) == expected
    # Short documents pass one Python process; long ones are cut, encoded and checked.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 4
