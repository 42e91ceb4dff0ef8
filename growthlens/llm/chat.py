"""Chat formatting from event logs, with Spark functions only.

A conversation arrives as events. Streamed deltas append to a message, an edit
replaces its text, and a regeneration discards what the message had so far. The
log is folded into final messages, and each conversation is rendered with marks
around its turns: [INST]role, a line break, the text and [/INST]; or <s> and
</s> around an assistant's turn, which a model learns to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The strings that mark turns. A backslash behind the first character makes ordinary text of them.
_CONTROL = r"(/?INST\]|/?s>)"


def escaped(text: Column) -> Column:
    """text with one more backslash inside everything that looks like a mark, so that it holds none."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that escaped() was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, message, role and text.

    events has conv_id, message (its place in the conversation), seq (the order
    of the events), kind (delta, edit or regenerate), role and text. A message
    consists of its last edit, if none was regenerated since, and the deltas
    behind it. A null text is empty, and so is a regeneration's. The role is
    that of the last event that has one. Events of equal seq follow in the
    order of kind and text.
    """
    own = Window.partitionBy("conv_id", "message").orderBy("seq", "kind", "text")
    rows = events.select("conv_id", "message", "seq", "kind", "role", F.when(F.col("kind").eqNullSafe("regenerate"), "").otherwise(F.coalesce("text", F.lit(""))).alias("text"))
    rows = rows.withColumn("place", F.row_number().over(own))
    resets = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("place"))).over(Window.partitionBy("conv_id", "message"))
    rows = rows.withColumn("since", F.coalesce(resets, F.lit(0)))
    parts = F.array_sort(F.collect_list(F.when(F.col("place") >= F.col("since"), F.struct("place", "text"))))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("place")))
    return rows.groupBy("conv_id", "message").agg(role.alias("role"), F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def format_chats(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans (start, length) in code points.

    The spans cover the assistants' texts, without marks and roles. Roles are
    URL-encoded, and a null one is empty.
    """
    learned = F.col("role").eqNullSafe("assistant")
    role = F.concat(F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    head = F.concat(F.when(learned, "<s>").otherwise("[INST]"), role)
    turns = final_messages(events).withColumns({"head": head, "body": escaped(F.col("text")), "tail": F.when(learned, "</s>").otherwise("[/INST]"), "learned": learned})
    turns = turns.withColumn("turn", F.concat("head", "body", "tail"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head") + 1
    turns = turns.withColumn("span", F.when(F.col("learned"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("message", "turn"))), lambda t: t["turn"]), "")
    return turns.groupBy("conv_id").agg(text.alias("formatted"), F.array_sort(F.collect_list("span")).alias("loss_spans"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    raw = F.regexp_extract_all(formatted, F.lit(r"(?s)(?:\[INST\]|<s>)(.*?)(?:\[/INST\]|</s>)"), F.lit(1))
    return F.transform(raw, lambda t: F.struct(F.url_decode(F.substring_index(t, "\n", 1)).alias("role"), unescaped(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")
