"""Conversations as training text, with the spans that the model learns to write.

The template (see :mod:`tallyflow.llm.chat_template`) decides how turns are marked.
Control strings begin with ``<|``.  Where a text holds such a string itself, the
``escape`` filter puts a backslash between the two characters, one more if there
are some already, so no text can end a turn or begin one, and ``unescape`` gives
back every text as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.chat_template import as_text, compile_template

#: Turns between start and end marks, the role in the first line; assistants' texts are what is learned.
CHAT_TEMPLATE = """
{%- for turn in turns -%}
<|im_start|>{{ turn.role | escape_line }}{{ "\\n" }}
{%- if turn.role == "assistant" -%}
    {% generation %}{{ turn.text | escape }}{% endgeneration %}
{%- else -%}
    {{ turn.text | escape }}
{%- endif -%}
<|im_end|>{{ "\\n" }}
{%- endfor -%}
"""
START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"

_CONTROL = re.compile(r"<(\\*)\|")


def escape(text: str | None) -> str:
    """The text without control strings; :func:`unescape` restores it."""
    text = as_text(text)
    return _CONTROL.sub(r"<\\\1|", text) if "<" in text else text


def escape_line(text: str | None) -> str:
    """:func:`escape` for what must stay in one line, such as a role."""
    return escape(text).replace("\n", LINE)


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(F.replace(text, F.lit(LINE), F.lit("\n")), r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    template: str = CHAT_TEMPLATE,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, spans``.

    ``template`` sees ``turns``, a list of rows with ``role`` and ``text``, in order of
    ``turn_col``, then role and text; repeated rows are repeated turns.  ``spans`` are the
    first character and the end of every text that the template puts in a generation block.

    Null roles and texts are empty, null turns come first, and rows without a conversation
    id are one conversation.  An empty table gives an empty result; other columns are ignored.
    A conversation is one training text, so its turns meet in one row, as large as that text.
    """
    def render_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape, "escape_line": escape_line})
        for batch in batches:
            texts, spans = zip(*(render(turns=list(rows)) for rows in batch["turns"]))
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": texts, "spans": [
                [{"start": start, "end": end} for start, end in found] for found in spans]})

    row = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(id_col).cast("string").alias("conv_id")).agg(
        F.array_sort(F.collect_list(row)).alias("turns"))
    return grouped.mapInPandas(
        render_all, "conv_id string, formatted string, spans array<struct<start: bigint, end: bigint>>"
    ).withColumn("conv_id", F.col("conv_id").cast(turns.schema[id_col].dataType))


def read_turns(formatted: Column) -> Column:
    """The turns in a text of :data:`CHAT_TEMPLATE`, as an array of ``role, text``."""
    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, "\n", 1)
        text = F.substr(marked, F.char_length(role) + 2, F.char_length(marked) - F.char_length(role) - 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, re.escape(START)), lambda marked: marked != ""), turn)


def learned_texts(formatted: Column, spans: Column) -> Column:
    """The texts that the model learns to write, as they were before escaping."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))
