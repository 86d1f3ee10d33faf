"""Turn conversations of many layouts into one chat format with a loss mask.

A record is a JSON object.  The fingerprint of its layout is a hash of the paths of its nested
fields; it selects a declared mapping that says which fields are the turns.  The
turns are written with markers around each; marker strings inside a role or text get a
backslash, which reading takes away again, so every text comes back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """``turns`` lists (role, field); a list field (``items``) has a turn per element."""

    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""


def paths(value, at: str = "") -> set[str]:
    """The paths of all nested fields; elements of a list share theirs."""
    if isinstance(value, dict):
        return set().union({at}, *(paths(v, f"{at}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return set().union({f"{at}[]"}, *(paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(fields: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(fields)).encode("utf-8", "surrogatepass"))


def _flat(*turns: tuple[str, str]) -> tuple[int, Layout]:
    return fingerprint({"", *(f".{name}" for _, name in turns)}), Layout(turns)


def _listed(items: str, role: str, text: str) -> tuple[int, Layout]:
    return fingerprint({"", f".{items}[]", f".{items}[].{role}", f".{items}[].{text}"}), Layout((), items, role, text)


LAYOUTS = dict([
    _listed("messages", "role", "content"),
    _listed("messages", "role", "text"),
    _listed("conversations", "from", "value"),
    _flat(("user", "prompt"), ("assistant", "response")),
    _flat(("user", "prompt"), ("assistant", "completion")),
    _flat(("user", "question"), ("assistant", "answer")),
    _flat(("user", "instruction"), ("assistant", "output")),
    _flat(("system", "system"), ("user", "prompt"), ("assistant", "response")),
    _flat(("system", "instruction"), ("user", "input"), ("assistant", "output")),
])
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


class UnknownLayout(ValueError):
    """No mapping is declared for a record's fields."""


def canonical_turns(record: dict) -> list[tuple[str, str]]:
    """The (role, text) turns of a record; null roles and texts are empty."""
    fields = paths(record)
    layout = LAYOUTS.get(fingerprint(fields))
    if layout is None and record in ({"messages": []}, {"conversations": []}):
        return []
    if layout is None:
        raise UnknownLayout(f"no mapping for fields {sorted(fields)}")
    if layout.items:
        turns = [(m[layout.role], m[layout.text]) for m in record[layout.items]]
        named = ROLES if layout.role == "from" else {}
        return [(named.get(r, r) or "", t or "") for r, t in turns]
    return [(role, record[name] or "") for role, name in layout.turns]


START, END = "<|im_start|>", "<|im_end|>\n"
#: What begins a control string of this or another common template, and the backslashes after its first character.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>|<)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>|<)")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of it that a model is trained on: assistant texts."""
    parts, mask, size = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
        body = escape(text)
        if role == "assistant":
            mask.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """The turns of a formatted conversation."""
    for m in TURN.finditer(formatted):
        yield unescape(m[1].replace("%0A", "\n").replace("%25", "%")), unescape(m[2])


def format_chats(records: DataFrame) -> DataFrame:
    """(conv_id, formatted, mask) of rows (conv_id, record), ``mask`` being an array of spans
    (start, end) in code points.  A null record is a conversation without turns; a layout without a
    mapping raises UnknownLayout."""
    def run(batches):
        for batch in batches:
            done = [render(canonical_turns(json.loads(r.as_py())) if r.is_valid else []) for r in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d[0] for d in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in d[1]] for d in done],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["conv_id", "formatted", "mask"])

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "record").mapInArrow(
        run, f"conv_id {kind}, formatted string, mask array<struct<start:int,end:int>>")


def message_records(conversations: DataFrame) -> DataFrame:
    """One record per conversation from rows (conv_id, turn, role, text), ordered by turn;
    equal turn numbers are ordered by role and text, and repeated rows stay."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("m"))
            .select("conv_id", F.to_json(F.struct(F.transform(
                "m", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))).alias("record")))


def digests(chats: DataFrame) -> DataFrame:
    """What reading formatted conversations back gives: conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256 and formatted_chars."""
    def run(batches):
        for batch in batches:
            rows = []
            for text, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = list(read_back(text))
                loss = "".join(unescape(text[m["start"]:m["end"]]) for m in mask)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), sha256(told.encode()).hexdigest(), len(loss),
                             sha256(loss.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "mask").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
