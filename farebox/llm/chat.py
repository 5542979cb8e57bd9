"""Chat formatting with one training example per assistant turn.

A conversation becomes one example for each assistant turn: all turns before
it as context, and that reply as the only trainable text. Turns after the
last reply would belong to no example, so they close the conversation in one
more example without a target.

Markers are strings such as ``<|im_start|>``. Inside texts and roles, a
backslash is put between ``<`` and ``|`` (one more where some stand there
already), so no text can forge a marker and the change can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Training examples of (conv_id, turn, role, text) rows: conv_id,
    ``example`` (from 0), ``n_examples``, ``formatted``, and the trainable
    span ``loss_start`` (code points before it) and ``loss_chars``.

    Turns are ordered by turn number, then role and text; null turns come
    first, null roles and texts are empty. A null conv_id is a conversation
    like any other.
    """
    empty = F.lit("")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = turns.select("conv_id", F.struct("turn", "role", "text", _head(F.col("role")).alias("head"),
                                             escape(F.col("text")).alias("body")).alias("said"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    n = F.size("said")
    # The turn that ends each example.
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (F.element_at("said", i)["role"] == TRAINED_ROLE) | (i == n))
    examples = whole.withColumn("ends", ends).select(
        "conv_id", "said", F.size("ends").alias("n_examples"), F.posexplode("ends").alias("example", "end"))
    last = F.element_at("said", F.col("end"))
    trained = last["role"] == TRAINED_ROLE
    context = F.array_join(F.transform(F.slice("said", 1, F.col("end") - 1),
                                       lambda s: F.concat(s["head"], s["body"], F.lit(END + "\n"))), "")
    opened = F.concat(context, last["head"])
    return examples.select(
        "conv_id", "example", "n_examples", F.concat(opened, last["body"], F.lit(END + "\n")).alias("formatted"),
        F.when(trained, F.length(opened)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(last["body"])).otherwise(0).alias("loss_chars"))


def loss_text(examples: DataFrame) -> Column:
    """The trainable text of each example, unescaped."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_chars"]))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted example, unescaped."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len("\n" + END + "\n"))
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))
    return F.transform(parts, turn)
