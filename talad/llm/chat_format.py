"""Conversations as training text that can be read back exactly.

A turn is written plainly first and read back by the parser. Where that does not give the same turn, because
its text holds strings of the template, those strings are escaped; the result always reads back. Only column functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"


def escape(text: Column) -> Column:
    """Keep `<|` from appearing: one more backslash between the two characters."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _read_turn(part: Column) -> Column:
    """(role, text) of what follows a start mark."""
    role = F.substring_index(part, "\n", 1)
    text = F.substring_index(F.substring(part, F.length(role) + 2, F.length(part)), END, 1)
    plain_role = unescape(F.replace(role, F.lit(LINE), F.lit("\n")))
    return F.struct(plain_role.alias("role"), unescape(text).alias("text"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.split(formatted, START.replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), _read_turn)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    Takes conv_id, turn, role and text. `loss_spans` are the texts of `learn_role` in `formatted`, as (start, end) in
    code points, end exclusive. Null texts and roles count as empty. Turns are ordered by number, ties by role and
    text, and repeated rows stay repeated. Rows with a null conv_id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = _render(role, text)
    back = read_turns(plain)
    same = (F.size(back) == 1) & (back[0]["role"] == role) & (back[0]["text"] == text)
    written_role = F.when(same, role).otherwise(F.replace(escape(role), F.lit("\n"), F.lit(LINE)))
    written_text = F.when(same, text).otherwise(escape(text))
    rows = turns.select("conv_id", "turn", role.alias("role"), written_role.alias("_role"), written_text.alias("_text"))
    rows = rows.withColumn("piece", _render(F.col("_role"), F.col("_text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "_text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)) + F.length("_role") + len(START) + 1
    span = F.struct(start.alias("start"), (start + F.length("_text")).alias("end"))
    rows = rows.select("conv_id", "role", "piece", span.alias("span"))
    whole = F.array_sort(F.collect_list(F.struct("span", "piece", "role")))
    return rows.groupBy("conv_id").agg(whole.alias("all")).select(
        "conv_id",
        F.array_join(F.col("all.piece"), "").alias("formatted"),
        F.transform(F.filter("all", lambda x: x["role"] == learn_role), lambda x: x["span"]).alias("loss_spans"),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), ""
    )
