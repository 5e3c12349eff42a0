"""Chat turns as one training text per conversation, with Spark expressions only.

Adjacent turns of one role share a block. Texts keep their place between the
control strings because an opening ``<|`` inside them is escaped; the escape
adds one backslash, so that reading removes exactly one and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
NEXT = "<|im_next|>"
END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(df: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``parts``, the text in order as structs (text, loss), and ``formatted``.

    ``parts.loss`` is the loss mask: true exactly for the texts of the role
    ``learn_from``. Turns are ordered by ``turn``, nulls first; turns with the
    same number by role and text. Null roles and texts count as empty; repeated
    rows are turns of their own. Rows without ``conv_id`` form one conversation.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(item: Column, number: Column) -> Column:
        before = F.try_element_at(F.col("turns"), F.greatest(number, F.lit(1)))
        opening = F.concat(F.lit(START), escape(item["role"]), F.lit("\n"))
        mark = (F.when(number == 0, opening).when(before["role"] == item["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.array(part(mark, F.lit(False)), part(escape(item["text"]), item["role"] == learn_from))

    parts = F.concat(F.flatten(F.transform("turns", block)), F.array(part(F.lit(END), F.lit(False))))
    return (turns.select("conv_id", parts.alias("parts"))
            .withColumn("formatted", F.array_join(F.col("parts.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of structs (role, text)."""
    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(role) + 2), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: turns_of(F.regexp_replace(b, r"<\|im_end\|>\n\z", ""))))


def loss_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
