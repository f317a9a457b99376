"""The template language, and conversations read back from their formatted text."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemart.llm import chat_template, conversations
from tidemart.llm.chat_template import Text, TemplateError, compile_template

# The turns of this file are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, part int, id string"


def render(source, filters=None, **env):
    return "".join(text for text, _ in compile_template(source, filters)(env))


@pytest.mark.parametrize("source, expected", [
    ("a {{ x }} b", "a 7 b"),
    ("{{ missing }}{{ none }}", ""),
    ("{% for i in items %}{{ loop.index }}{{ i.n }}{% if not loop.last %},{% endif %}{% endfor %}", "1a,2b,3"),
    ("{% for i in items -%}   {{ loop.index0 }}   {%- endfor %}", "012"),
    ("{% if x == 7 and 'b' in items[1].n %}yes{% else %}no{% endif %}", "yes"),
    ("{% if x < 7 %}less{% elif x > 7 %}more{% else %}same{% endif %}", "same"),
    ("{% set y = x + 1 %}{{ y }}{# never shown #}", "8"),
    ("{{ 'ab' | upper }}{{ items[0]['n'] | upper }}", "ABA"),
    ("{{ x == 7 or missing.name }}", "True"),
    ("{{ '{' }}{", "{{"),
])
def test_language(source, expected):
    assert render(source, {"upper": str.upper}, x=7, items=[{"n": "a"}, {"n": "b"}, {"n": None}]) == expected


@pytest.mark.parametrize("source", ["{{ ''.__class__ }}", "{{ f(1) }}", "{{ [i for i in x] }}", "{{ x | unknown }}", "{{ x +  }}",
                                    "{% for i in x %}", "{% import os %}", "{{ (lambda: 1) }}", "{{ 2 ** 99 }}"])
def test_sandbox(source):
    with pytest.raises(TemplateError):
        render(source, x=[1])


def test_constants_are_folded():
    source = "a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% elif true %}d{% else %}{{ y }}{% endif %}{% if false %}z{% endif %}e"
    assert chat_template._Parser(source, {}).body()[0] == [Text("abcde")]


def test_generation_blocks_are_marked():
    pieces = compile_template("a{% generation %}b{{ x }}{% endgeneration %}c")({"x": 1})
    assert list(pieces) == [("a", False), ("b", True), ("1", True), ("c", False)]


@given(st.lists(st.sampled_from(["<", "\\", "/s>", "</s>", "[", "INST]", "[/INST]", "<|eot_id|>", "|eot_id|>", "x", "é"]), max_size=12).map("".join))
@settings(max_examples=300, deadline=None)
def test_escape_round_trip(text):
    escape = conversations.Escape()
    safe = escape.escape(text)
    assert escape.restore(safe) == text
    assert not any(c in safe for c in conversations.CONTROLS)


def expected(turns):
    said = "".join(text or "" for role, text in turns if role == "assistant")
    whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest()


def test_conversations_read_back(spark):
    cases = {
        1: [("system", "be <|eot_id|> brief"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        2: [("user", None), ("assistant", ""), ("assistant", "two\n\nlines é🙂"), (None, "nobody")],
        3: [("assistant", "<\\/s> \\ <")],
        4: [("user" if i % 2 else "assistant", f"turn {i} " * (i % 50)) for i in range(500)],
        None: [("user", "no id")],
        6: [("tool<|end_header_id|>\n", "x"), ("assistant", "y" * 10_000), ("assistant", "y" * 10_000)],
    }
    rows = [(c, i, role, text, 1, "clash") for c, turns in cases.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], SCHEMA)
    got = {r["conv_id"]: r for r in conversations.conversation_digests(df, part_chars=4096).collect()}
    assert {c: tuple(r)[1:5] for c, r in got.items()} == {c: expected(turns) for c, turns in cases.items()}
    formatted = conversations.format_conversations(df, part_chars=4096)
    assert formatted.where("conv_id = 4").count() > 1
    assert formatted.where("conv_id = 3").first()["formatted"] == "<|start_header_id|>assistant<|end_header_id|>\n<\\\\/s> \\ <<|eot_id|>"


def test_turns_without_number_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, None, "user", "first", 0, ""), (1, 1, "user", "b", 0, ""), (1, 1, "user", "b", 0, ""),
                                (1, 1, "assistant", "a", 0, "")], SCHEMA)
    row = conversations.conversation_digests(df).first()
    assert tuple(row)[1:5] == expected([("user", "first"), ("assistant", "a"), ("user", "b"), ("user", "b")])


def test_empty_table(spark):
    assert conversations.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def test_turns_can_be_read_once(spark):
    twice = "{% for t in turns %}{% endfor %}{% for t in turns %}{% endfor %}"
    df = spark.createDataFrame([(1, 1, "user", "b", 0, "")], SCHEMA)
    with pytest.raises(Exception, match="only once"):
        conversations.format_conversations(df, twice).collect()
