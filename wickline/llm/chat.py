"""Chat conversations as training text: one example for every assistant turn.

Everything here is a column expression, a window or a grouping; no Python runs
on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import staged

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless: backslashes are doubled, ``<|`` becomes ``<\\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` and ``segments``, whose texts joined are the formatted
    conversation; ``reply`` marks the texts of assistant turns.  A turn is
    ``<|im_start|>role``, a line end, the escaped text and ``<|im_end|>``.
    Null roles and texts are empty.  Every row is a turn, repeated rows too;
    rows with the same turn number are ordered by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    segment = lambda t, reply: F.struct(t.alias("text"), F.lit(reply).alias("reply"))
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit("\n"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.when(
            t["role"] == "assistant", F.array(segment(head(t), False), segment(escape(t["text"]), True),
                                              segment(F.lit(END), False)))
            .otherwise(F.array(segment(F.concat(head(t), escape(t["text"]), F.lit(END)), False))))).alias("segments"))


def prefix_examples(formatted: DataFrame) -> DataFrame:
    """Expand every assistant turn into an example of its own.

    Returns ``conv_id``, ``example`` (from 0), ``context`` (all that stands
    before the reply, nothing of it trainable), ``target`` (the reply, the only
    part to learn) and ``rest`` (what follows a conversation's last reply; null
    in its other examples).  A conversation without an assistant turn has one
    row, with all of it as context and neither number nor target.
    """
    text = lambda start, length: F.array_join(F.transform(F.slice("segments", start, length), lambda s: s["text"]), "")
    n, at = F.size("segments"), F.col("at")
    places = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at("segments", i)["reply"])
    replies = formatted.select("conv_id", "segments", F.size(places).alias("replies"),
                               F.posexplode_outer(places).alias("example", "at"))
    return replies.select(
        "conv_id", "example", text(F.lit(1), F.coalesce(at - 1, n)).alias("context"),
        F.when(at.isNotNull(), F.element_at("segments", at)["text"]).alias("target"),
        F.when(at.isNull(), "").when(F.col("example") == F.col("replies") - 1, text(at + 1, n)).alias("rest"))


def examples_digest(examples: DataFrame) -> DataFrame:
    """What conversations say and what is trained on, read from their examples.

    A conversation's last example holds all of its text, so its turns are read
    there, row by row; only targets are brought together.
    """
    whole = F.concat("context", F.coalesce("target", F.lit("")), "rest")
    body = lambda part: unescape(F.substring(part, len(START) + 1, 2**31 - 1))
    turns = F.transform(F.filter(F.split(whole, r"<\|im_end\|>\n"), lambda p: p != ""), body)
    said = F.struct(F.size(turns).cast("long").alias("n_turns"),
                    F.sha2(F.concat(F.array_join(turns, "\n"), F.lit("\n")), 256).alias("turns_sha256"),
                    F.length(whole).cast("long").alias("formatted_chars"))
    rows = examples.select("conv_id", F.struct("example", "target").alias("reply"), F.when(F.col("rest").isNotNull(), said).alias("said"))
    learned = F.array_join(F.transform("replies", lambda r: unescape(r["target"])), "")
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("reply")).alias("replies"), F.max("said").alias("said"))
            .select("conv_id", "said", learned.alias("learned"))
            .select("conv_id", "said.n_turns", "said.turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "said.formatted_chars"))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, write their examples and read them back.

    Returns per conversation ``n_turns``, ``turns_sha256`` (role, line end,
    text, line end of every turn), ``loss_chars`` and ``loss_sha256`` (all
    targets in order, unescaped) and ``formatted_chars``.  Turns whose
    ``conv_id`` is null form one conversation.
    """
    return examples_digest(staged(prefix_examples(format_conversations(turns)), "chat_examples"))
