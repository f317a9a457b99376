"""Conversations written as training text, with the parts that the model learns to write.

Rows of single turns are grouped and sorted by Spark and then streamed
through a compiled template, so a conversation never has to fit in memory.
Control strings that occur inside a turn are escaped and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemart.llm.chat_template import Piece, TemplateError, compile_template
from tidemart.llm.corpus import python_ready, text_of

#: Strings that structure a conversation in the formats whose texts may turn up inside a turn.
CONTROLS = ("<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>", "<s>", "</s>", "[INST]", "[/INST]")

HEADER_TEMPLATE = r"""
{%- for turn in turns -%}
<|start_header_id|>{{ turn.role | escape }}<|end_header_id|>{{ '\n' }}
{%- if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}
{%- else %}{{ turn.text | escape }}{% endif %}<|eot_id|>
{%- endfor -%}"""
#: One turn as the template writes it.
_TURN = re.compile(r"<\|start_header_id\|>(.*?)<\|end_header_id\|>\n(.*?)<\|eot_id\|>", re.DOTALL)

#: A conversation is continued in another row once a row has so many code points.
PART_CHARS = 1 << 20
_ROWS = 200


class Escape:
    r"""Keeps control strings apart from the same strings inside a text.

    A backslash is put behind the first character: ``</s>`` becomes
    ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. Other text stays as it is.
    """

    def __init__(self, controls: Sequence[str] = CONTROLS) -> None:
        first = {c[0] for c in controls}
        if any(len(c) < 2 or "\\" in c or first & set(c[1:]) for c in controls):
            raise ValueError("the first character of a control string must not occur later in any of them, nor a backslash anywhere")
        self._any = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in controls))

    def escape(self, text: str | None) -> str:
        return self._any.sub(lambda m: m[0][0] + "\\" + m[0][1:], text or "")

    def restore(self, text: str) -> str:
        return self._any.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


class _Turns:
    """The turns of one conversation as they stream in; a template can go through them once."""

    def __init__(self, rows: Iterator[dict]) -> None:
        self._rows: Iterator[dict] | None = rows

    def __iter__(self) -> Iterator[dict]:
        if self._rows is None:
            raise TemplateError("the turns of a conversation can be read only once")
        rows, self._rows = self._rows, None
        return rows


def _parts(pieces: Iterable[Piece], part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """The rendered text in parts, with the spans of each that lie in generation blocks."""
    texts: list[str] = []
    spans: list[dict] = []
    size, inside = 0, False
    for text, learned in pieces:
        if size >= part_chars and not learned:
            yield "".join(texts), spans
            texts, spans, size = [], [], 0
        if learned and inside:
            spans[-1]["end"] += len(text)
        elif learned:
            spans.append({"start": size, "end": size + len(text)})
        inside = learned
        texts.append(text)
        size += len(text)
    yield "".join(texts), spans


def format_conversations(turns: DataFrame, template: str = HEADER_TEMPLATE, controls: Sequence[str] = CONTROLS, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         part_chars: int = PART_CHARS) -> DataFrame:
    """(id, part, formatted, learned) for every conversation.

    ``learned`` lists the [start, end) code points that the template puts in
    generation blocks. A conversation of over ``part_chars`` code points goes
    on in further parts; its rows follow one another, here and in files
    written from here. The template finds the turns in ``turns``, each with
    ``turn``, ``role`` and ``text``, and the filter ``escape``.

    Null roles and texts count as empty. Turns without a number come first;
    equal numbers are ordered by role and text, and repeated rows are turns of
    their own. Rows without an id are one conversation without an id.
    """
    id_type = turns.schema[id_col].dataType
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), text_of(role_col).alias("role"),
                        text_of(text_col).alias("text"))
    streamed = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("part", T.IntegerType()), T.StructField("formatted", T.StringType()),
                           T.StructField("learned", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": Escape(controls).escape})
        read = (row for batch in batches for row in batch.to_pylist())
        waiting: list[dict] = []
        size = 0
        for conversation, group in groupby(read, itemgetter("id")):
            for part, (text, spans) in enumerate(_parts(render({"turns": _Turns(group)}), part_chars)):
                waiting.append({id_col: conversation, "part": part, "formatted": text, "learned": spans})
                size += len(text)
                if size >= PART_CHARS:
                    yield pa.RecordBatch.from_pylist(waiting, arrow)
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, arrow)

    return python_ready(streamed).mapInArrow(write, schema)


def _digest(parts: Iterable[dict], escape: Escape) -> dict:
    turns, learned, rest = hashlib.sha256(), hashlib.sha256(), ""
    n_turns = learned_chars = chars = 0
    for part in parts:
        text = part["formatted"]
        chars += len(text)
        for span in part["learned"]:
            said = escape.restore(text[span["start"]:span["end"]])
            learned_chars += len(said)
            learned.update(said.encode())
        rest, end = rest + text, 0
        for turn in _TURN.finditer(rest):
            turns.update(f"{escape.restore(turn[1])}\n{escape.restore(turn[2])}\n".encode())
            n_turns, end = n_turns + 1, turn.end()
        rest = rest[end:]
    return {"n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": learned_chars, "loss_sha256": learned.hexdigest(),
            "formatted_chars": chars}


def conversation_digests(turns: DataFrame, id_col: str = "conv_id", part_chars: int = PART_CHARS) -> DataFrame:
    """Format all conversations and report what can be read back from the formatted text alone.

    ``turns_sha256`` covers role, line feed, text and line feed of every
    turn, ``loss_sha256`` and ``loss_chars`` the text the model learns to write.
    """
    formatted = format_conversations(turns, id_col=id_col, part_chars=part_chars)
    schema = T.StructType([formatted.schema[id_col], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escape, found = Escape(), []
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, parts in groupby(rows, itemgetter(id_col)):
            found.append({id_col: conversation, **_digest(parts, escape)})
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist(found, arrow)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, arrow)

    return formatted.mapInArrow(read, schema)
