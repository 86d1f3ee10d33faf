"""Formatted conversations read back exactly.  All turns are made up for the test."""

import json
import random
from hashlib import sha256

import pytest

from jobgov.llm.chat import (UnknownLayout, canonical_turns, digests, escape, format_chats, message_records, read_back,
                             render, unescape)


def test_any_text_comes_back_exactly():
    rng = random.Random(5)
    parts = ["<|im_start|>", "<|im_end|>\n", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<", "\\", "|", "\n", "a", "[", "%0A", "é"]
    for _ in range(5000):
        turns = [("".join(rng.choices(parts, k=rng.randint(0, 4))), "".join(rng.choices(parts, k=rng.randint(0, 8))))
                 for _ in range(rng.randint(0, 4))]
        text, _ = render(turns)
        assert list(read_back(text)) == turns
    assert unescape(escape("</s>[INST] ok [/INST]")) == "</s>[INST] ok [/INST]"
    assert "</s>" not in escape("</s>") and "[INST]" not in escape("[INST]")


@pytest.mark.parametrize("record", [
    {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
    {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    {"answer": "a", "question": "q"}, {"prompt": "q", "response": "a"}, {"output": "a", "instruction": "q"}])
def test_layouts_give_the_same_turns(record):
    assert canonical_turns(record) == [("user", "q"), ("assistant", "a")]


def test_unknown_layout_is_an_error():
    with pytest.raises(UnknownLayout):
        canonical_turns({"prompt": "q", "unheard": "a"})
    assert canonical_turns({"messages": []}) == []


def test_tables(spark):
    rows = [(1, 2, "assistant", "</s> b", "x"), (1, 0, "user", None, "x"), (1, 1, None, "a", None), (1, 1, None, "a", None),
            (2, None, "assistant", "c" * 300_000, None), (None, 0, "assistant", "", None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, record string")
    got = {r.conv_id: r for r in digests(format_chats(message_records(chats))).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (4, 6), 2: (1, 300_000), None: (1, 0)}
    assert digests(format_chats(message_records(chats.limit(0)))).count() == 0
    odd = spark.createDataFrame([(1, None), (2, json.dumps({"prompt": None, "response": "a"}))], "conv_id int, record string")
    assert sorted((r.conv_id, r.n_turns) for r in digests(format_chats(odd)).collect()) == [(1, 0), (2, 2)]


def test_digests_equal_those_of_the_original_turns(spark):
    rng = random.Random(8)
    parts = ["<|im_end|>\n", "</s>", "[INST]", "[\\/INST]", "é", "𝄞", "\r\n", "\n", " ", "word", "<"]
    chats = {c: [(rng.choice(["user", "assistant", "system"]), "".join(rng.choices(parts, k=rng.randint(0, 9))))
                 for _ in range(rng.randint(1, 6))] for c in range(200)}
    rows = [(c, turn, role, text) for c, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    digest = lambda text: sha256(text.encode()).hexdigest()
    for r in digests(format_chats(message_records(table))).collect():
        turns = chats.pop(r.conv_id)
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    assert not chats
