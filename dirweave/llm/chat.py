"""Chat training examples: every assistant turn with all turns before it as context.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Strings that a template or a
tokenizer reads as control marks get a backslash behind their first character when they
occur inside a role or text, so a text can never end its turn, and removing one backslash
restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# the tail of a control mark, after its opening character: <| of this template, <s>, </s>, [INST], [/INST]
_TAIL = r"(\||/?s>|/?INST\])"
_CONTROL = r"([<\[])(\\*)" + _TAIL
_ESCAPED = r"([<\[])\\(\\*)" + _TAIL


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def prefix_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training example for each turn of ``trained_role``.

    Returns conv_id, example_no (the target's position among the turns, from 1), text
    (all turns up to and with the target, formatted), and loss_start and loss_chars: the
    code points of ``text``, counted from 0, that hold the target's text. Only they are
    trained on.

    Turns are ordered by turn, then role and text, so ties and repeated rows are kept in
    a fixed order. Null roles and texts count as empty; null conv_ids form one conversation.
    A conversation that doesn't end with a trained turn has one more row with loss_chars
    null, which holds its turns to the end, so no text is lost. The output grows with the
    square of a conversation's turns, as each example carries its whole context.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("said"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    body, end = escape(F.col("said")), "<|end|>"
    trained = F.col("role") == trained_role
    return (turns
            .withColumn("body_chars", F.length(body))
            .withColumn("piece", F.concat(F.lit("<|turn|>"), escape(F.col("role")),
                                          F.lit("<|text|>"), body, F.lit(end)))
            .withColumn("is_last", F.lead(F.lit(1)).over(ordered).isNull())
            .withColumn("example_no", F.row_number().over(ordered))
            .withColumn("pieces", F.collect_list("piece").over(so_far))
            .filter(trained | F.col("is_last"))
            .withColumn("text", F.array_join("pieces", ""))
            .select("conv_id", "example_no", "text",
                    F.when(trained, F.length("text") - len(end) - F.col("body_chars"))
                    .alias("loss_start"),
                    F.when(trained, F.col("body_chars")).alias("loss_chars")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back and sum them up, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role, line feed, text, line
    feed), loss_chars and loss_sha256 (of the texts under the loss masks, in order) and
    formatted_chars (of all examples). Equal digests before and after a run show that
    formatting lost or changed nothing.
    """
    target = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars")))
    back = examples.groupBy("conv_id").agg(
        F.max_by("text", "example_no").alias("whole"),
        F.array_sort(F.collect_list(F.when(
            F.col("loss_chars").isNotNull(),
            F.struct("example_no", target.alias("said"))))).alias("targets"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.filter(F.split("whole", r"<\|end\|>", -1), lambda t: t != "")
    plain = F.transform(turns, lambda t: unescape(F.regexp_replace(
        F.regexp_replace(t, r"^<\|turn\|>", ""), r"<\|text\|>", "\n")))
    loss = F.array_join(F.transform("targets", lambda t: t["said"]), "")
    return back.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(plain, lambda t: F.concat(t, F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return each one's digests, read back from the output."""
    return example_digests(prefix_examples(conversations))
