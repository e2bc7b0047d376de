"""Chat records to turns, to formatted text and back.  All chats here are made up for the tests."""

import json
import re

from pyspark.sql import functions as F

from panelkit.llm import chat

USER, ANSWER = {"role": "user", "content": "hi"}, {"role": "assistant", "content": "hello"}


def test_layouts(spark):
    plain = [("user", "hi"), ("assistant", "hello")]
    cases = [
        ({"messages": [USER, ANSWER]}, "messages", plain),
        ({"messages": [USER, ANSWER | {"weight": 1}], "id": {"messages": [1]}}, "messages", plain),
        ({"conversations": [{"from": "human", "value": "hi"}, {"value": "hello", "from": "gpt"}, {"from": "tool", "value": "x"}]}, "conversations", plain + [("tool", "x")]),
        ({"prompt": "hi", "response": "hello", "source": "a: b"}, "prompt", plain),
        ({"system": "be kind", "prompt": "hi", "response": "hello"}, "prompt with system", [("system", "be kind"), *plain]),
        ({"instruction": "hi", "output": "hello"}, "instruction", plain),
        ({"instruction": "be kind", "input": "hi", "output": "hello"}, "instruction with input", [("system", "be kind"), *plain]),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        ({"prompt": 5, "response": None}, "prompt", [("user", "5"), ("assistant", "")]),
        ({"messages": []}, None, None), ({"text": "hi"}, None, None), ({}, None, None), ([1], None, None), ("hi", None, None),
    ]
    rows = [(n, json.dumps(r), "x") for n, (r, _, _) in enumerate(cases)] + [(98, "{", "x"), (99, None, "x")]
    found = {r.n: r for r in chat.read_turns(spark.createDataFrame(rows, "n int, record string, role string")).collect()}
    for n, (_, layout, turns) in enumerate(cases):
        assert found[n].layout == layout
        assert (found[n].turns and [tuple(t) for t in found[n].turns]) == turns
    assert found[98].turns is None and found[99].turns is None and found[99].role == "x"


def test_field_paths(spark):
    record = {"a": [{"b": {"c": 1}}, {"d e": [[{"f": None}]]}], "ARRAY<": 1, "g": "x: y"}
    paths = spark.createDataFrame([(json.dumps(record),)], "r string").select(chat.field_paths(F.parse_json("r"))).first()[0]
    assert sorted(paths) == sorted(["`ARRAY<`", "a", "a[].b", "a[].b.c", "a[].`d e`", "a[].`d e`[][].f", "g"])


def test_formatted_text_reads_back(spark):
    odd = ["", " ", "</s>[INST] ok [/INST]", "<\\/s> [\\\\INST] [ROLE] x [TEXT] y [/TEXT]", "[", "<", "a\n\\", " [TEXT] ", "<s><</s>>", "$1 \\1", "日本 [/INST"]
    talks = [[(role, text), ("assistant", text), ("user", odd[i - 1]), (text, "x")] for i, text in enumerate(odd) for role in ("user", "system", "", "a b")]
    talks += [[], [("assistant", "only")], [("user", "a"), ("user", "a"), ("assistant", "x" * 200_000)]]
    rows = spark.createDataFrame(list(enumerate(talks)), f"n int, turns {chat.TURNS}").withColumn("pieces", chat.format_turns("turns"))
    rows = rows.withColumns({"text": chat.formatted_text("pieces"), "loss": chat.learned_text("pieces")}).withColumn("back", chat.parse_turns("text"))
    for r in rows.collect():
        assert [tuple(t) for t in r.back] == talks[r.n]
        assert r.loss == "".join(text for role, text in talks[r.n] if role == "assistant")
        marks = re.findall(r"</s>|\[/INST\]|\[/TEXT\]", r.text)
        assert len(marks) == len(talks[r.n])
