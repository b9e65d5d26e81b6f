"""Training conversations from reply trees, with column expressions only.

A tree of messages holds many conversations, one for each path from its root
to a leaf.  Self-joins that double their reach find every path's score; the
best paths are then listed message by message and formatted with a template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.session import checkpoint_root

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: The template's own marks, and those that common chat tokenizers read as control tokens.
CONTROLS = (START, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")


def _control_tails(before: str) -> str:
    """A pattern for the place after a control string's first character, ``before`` it and any backslashes."""
    found = []
    for first in sorted({c[0] for c in CONTROLS}):
        tails = "|".join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)
        found.append(f"(?<={re.escape(first)}){before}(?=\\\\*+(?:{tails}))")
    return "|".join(found)


def escape(text: Column) -> Column:
    """``text`` with a backslash put into each control string, after any that are there."""
    return F.regexp_replace(text, _control_tails(""), "\\\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _control_tails("\\\\"), "")


def link_turns(turns: DataFrame) -> DataFrame:
    """Messages for ``best_branches`` from plain conversations (conv_id, turn, role, text): each turn replies to the last.

    Rows with the same turn follow each other.
    """
    checkpoint_root(turns.sparkSession)
    numbered = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("message_id")).checkpoint()
    order = Window.partitionBy("conv_id").orderBy("turn", "message_id")
    return numbered.select(
        F.col("conv_id").alias("tree_id"), "message_id", F.lag("message_id").over(order).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text")


def best_branches(spark: SparkSession, messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on the ``per_tree`` best root-to-leaf paths of each tree.

    ``messages``: tree_id, message_id (unique), parent_id, score.  A path's
    score is the mean of its messages', null counting as 0; ties go to the
    longer path, then to the earlier leaf.  A message whose parent is missing
    is a root.  Returns tree_id, leaf_id, branch_rank (from 1), branch_score,
    message_id and above_leaf (0 for the leaf).  Messages that reply in a
    circle raise an error.
    """
    checkpoint_root(spark)
    known = messages.select(F.col("message_id").alias("parent_id"))
    hop = (
        messages.join(known.withColumn("is_known", F.lit(True)), "parent_id", "left")
        .select("message_id", F.when(F.col("is_known"), F.col("parent_id")).alias("up"),
                F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth"))
        .checkpoint()
    )
    count, hops = hop.count(), []
    while not (open_ := hop.where("up is not null")).isEmpty():
        if 1 << len(hops) > count:
            raise ValueError("some messages reply to each other in a circle")
        hops.append(open_.select("message_id", "up"))
        further = hop.select(F.col("message_id").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("deeper"))
        hop = (
            open_.join(further, "up")
            .select("message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
                    (F.col("depth") + F.col("deeper")).alias("depth"))
            .union(hop.where("up is null"))  # these have reached their root
            .checkpoint()
        )
    leaves = messages.select("tree_id", "message_id").join(
        messages.select(F.col("parent_id").alias("message_id")), "message_id", "left_anti")
    by_score = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), F.desc("depth"), "message_id")
    paths = (
        leaves.join(hop, "message_id").withColumn("branch_score", F.col("total") / F.col("depth"))
        .withColumn("branch_rank", F.row_number().over(by_score)).where(F.col("branch_rank") <= per_tree)
        .select("tree_id", F.col("message_id").alias("leaf_id"), "branch_rank", "branch_score", "message_id",
                F.lit(0).cast("long").alias("above_leaf"))
        .checkpoint()
    )
    for power in reversed(range(len(hops))):  # each ancestor's distance is one sum of powers of two
        above = paths.join(hops[power], "message_id").select(
            "tree_id", "leaf_id", "branch_rank", "branch_score", F.col("up").alias("message_id"),
            (F.col("above_leaf") + (1 << power)).alias("above_leaf"))
        paths = paths.union(above).checkpoint()
    return paths


def format_branches(branches: DataFrame, messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each path of ``branches``.

    Returns tree_id, leaf_id, branch_rank, branch_score, n_turns, formatted
    and loss_spans: start and length, in code points, of each text of
    ``trained_role`` in ``formatted``.  Null roles and texts are empty.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    turns = (
        branches.join(messages.select("message_id", "role", "text"), "message_id")
        .withColumn("head", F.concat(F.lit(START), role, F.lit(TEXT))).withColumn("body", text)
        .withColumn("size", F.length("head") + F.length("body") + len(END))
    )
    so_far = Window.partitionBy("leaf_id").orderBy(F.desc("above_leaf"))
    placed = turns.select(
        "tree_id", "leaf_id", "branch_rank", "branch_score",
        F.struct(
            (-F.col("above_leaf")).alias("place"), F.concat("head", "body", F.lit(END)).alias("turn"),
            F.when(F.col("role") == trained_role, F.struct(
                (F.sum("size").over(so_far) - F.col("size") + F.length("head")).alias("start"),
                F.length("body").cast("long").alias("length"))).alias("loss"),
        ).alias("part"))
    return (
        placed.groupBy("leaf_id", "tree_id", "branch_rank", "branch_score")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select("tree_id", "leaf_id", "branch_rank", "branch_score", F.size("parts").cast("long").alias("n_turns"),
                F.array_join(F.col("parts.turn"), "").alias("formatted"),
                F.filter("parts.loss", lambda span: span.isNotNull()).alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.split(formatted, re.escape(END))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        unescape(F.substring_index(F.substring(turn, len(START) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(turn, TEXT, -1)).alias("text")))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, span["start"].cast("int") + 1, span["length"].cast("int"))))
