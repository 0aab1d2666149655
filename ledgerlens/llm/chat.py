"""Turning reply trees into training conversations.

Messages name the message they answer. Every path from a root to an unanswered message is
one possible conversation. Paths are found by self-joins that double their reach each
round, so a thread of a thousand messages takes ten rounds. The best-scored paths of each
tree are written as chat text, with the places of the assistant's words as a loss mask.

Only built-in Spark functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Texts can't hold "<" or "[", with which the control strings of chat templates begin.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")]


def escape(text: Column) -> Column:
    """Write a text so that it holds no control string; ``unescape`` gives it back exactly."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Messages of conversations that are stored as numbered turns: each answers the one before.

    Takes ``conv_id``, ``turn``, ``role``, ``text``. Turns without a number come first; equal
    numbers are ordered by role and text. Every row stays, copies too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree_id"),
        place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: ``tree_id``, ``leaf_id``, ``message_id``, ``height`` (0 at the leaf).

    A message whose parent is missing is a root. Messages that answer each other in a circle
    lead to no root and are on no path.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    ids = messages.select("tree_id", "message_id", "parent_id").checkpoint()
    parents = ids.select("tree_id", F.col("message_id").alias("parent_id")).distinct()
    ups = ids.join(parents, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("up"))
    answered = ups.select("tree_id", F.col("up").alias("message_id")).distinct()
    paths = ids.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("height")
    )
    roots = ids.join(ups, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    largest = ids.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    for k in range(largest.bit_length()):  # a path is no longer than its tree
        ups = ups.checkpoint()
        if ups.isEmpty():
            break
        further = paths.join(ups, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("height") + (1 << k)).alias("height")
        )
        paths = paths.union(further).checkpoint()
        above = ups.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("above"))
        ups = ups.join(above, ["tree_id", "up"]).select("tree_id", "message_id", F.col("above").alias("up"))
    rooted = paths.join(roots, ["tree_id", "message_id"]).select("tree_id", "leaf_id").distinct()
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` highest-scored conversations of each reply tree as chat text.

    Takes ``tree_id``, ``message_id`` (unique in its tree), ``parent_id``, ``role``, ``text``,
    ``score``. Gives ``tree_id``, ``leaf_id``, ``branch_score`` (sum over the path, null
    counting as 0), ``branch_rank`` (ties by leaf), ``formatted`` and ``loss_spans``: start
    (from 0) and length of each assistant text in ``formatted``. Null roles and texts count as
    empty. Messages without a tree or message id are left out; other columns are not used.
    """
    messages = messages.where("tree_id is not null and message_id is not null")
    paths = conversation_paths(messages)
    scored = (
        paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("branch_score"))
    )
    order = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf_id")
    chosen = scored.withColumn("branch_rank", F.row_number().over(order)).where(F.col("branch_rank") <= best)

    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    turns = messages.select(
        "tree_id",
        "message_id",
        F.concat(head, text, F.lit(TURN_END)).alias("turn"),
        F.when(F.col("role") == "assistant", F.length(head)).alias("head"),
        F.length(text).alias("size"),
    )
    branch = ["tree_id", "leaf_id", "branch_score", "branch_rank"]
    before = Window.partitionBy(*branch).orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0))
    span = F.when(
        F.col("head").isNotNull(), F.struct((start + F.col("head")).alias("start"), F.col("size").cast("long").alias("length"))
    )
    return (
        paths.join(chosen, ["tree_id", "leaf_id"])
        .join(turns, ["tree_id", "message_id"])
        .select(*branch, "height", "turn", span.alias("span"))
        .groupBy(*branch)
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("place"), "turn", "span"))).alias("turns"))
        .select(
            *branch,
            F.array_join("turns.turn", "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        body = F.substring(part, len(TURN_START) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2)
        return F.struct(
            unescape(F.replace(role, F.lit("&#10;"), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask of a formatted conversation, in order."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))),
        "",
    )
