"""Reply trees: every path found, the best chosen, and texts read back exactly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riverbend.llm import chat

MESSAGES = "tree_id long, message_id long, parent_id long, score double, role string, text string"


def test_escaping_is_reversible(spark):
    rng = random.Random(2)
    parts = [*chat.CONTROLS, "<", "[", "\\", "|", "|end|>", "/s>", "INST]", "a", "$1", "é"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("safe", chat.escape(F.col("t")))
    for text, safe, back in df.withColumn("back", chat.unescape(F.col("safe"))).collect():
        assert back == text and not any(c in safe for c in chat.CONTROLS)


def plain_paths(messages):
    """Of each tree: the best path, as message ids from the root."""
    by_id = {m[1]: m for m in messages}
    parents = {m[2] for m in messages}
    best = {}
    for leaf in (m for m in messages if m[1] not in parents):
        path, at = [], leaf
        while at:
            path.append(at)
            at = by_id.get(at[2])
        score = sum(m[3] or 0 for m in path) / len(path)
        key = (-score, -len(path), leaf[1])
        if leaf[0] not in best or key < best[leaf[0]][0]:
            best[leaf[0]] = (key, [m[1] for m in reversed(path)])
    return {tree: path for tree, (_, path) in best.items()}


def test_best_branches(spark):
    rng = random.Random(3)  # made-up trees, one of them a long chain
    messages = [(0, i, i - 1 if i else None, None, "user", None) for i in range(70)]
    for tree in range(1, 12):
        for i in range(rng.randrange(1, 25)):
            messages.append((tree, tree * 100 + i, tree * 100 + rng.randrange(i) if i else 9999, rng.randrange(4) / 2, "assistant", f"t{i}"))
    df = spark.createDataFrame(messages, MESSAGES)
    branches = chat.best_branches(spark, df)
    found = {}
    for row in branches.orderBy(F.desc("above_leaf")).collect():
        found.setdefault(row.tree_id, []).append(row.message_id)
    assert found == plain_paths(messages)
    every = chat.best_branches(spark, df, per_tree=1000)
    assert every.select("leaf_id").distinct().count() == len({m[1] for m in messages} - {m[2] for m in messages})


def test_replies_in_a_circle(spark):
    with pytest.raises(ValueError, match="circle"):
        chat.best_branches(spark, spark.createDataFrame([(1, 1, 2, 0.0, "a", "b"), (1, 2, 1, 0.0, "a", "b")], MESSAGES))


def test_conversations_read_back(spark):
    turns = [(1, 0, "system", None), (1, 1, "user", "</s>[INST] made up [/INST]"), (1, 2, "assistant", "<|end|>\U0001f600\\<\\|end|>"),
             (1, 2, "assistant", ""), (1, 5, "<|text|>", "x\n"), (None, 1, None, "no id"), (2, 7, "assistant", "one"), (2, 7, "assistant", "one")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    messages = chat.link_turns(df)
    out = chat.format_branches(chat.best_branches(spark, messages), messages)
    found = {r.tree_id: (r.n_turns, [tuple(t) for t in r.turns], r.loss) for r in out.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    for conv_id in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        assert found[conv_id] == (len(own), own, [t for r, t in own if r == "assistant"])
    assert chat.best_branches(spark, chat.link_turns(df.limit(0))).count() == 0
