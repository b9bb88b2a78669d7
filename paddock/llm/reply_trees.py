"""Turn reply trees into training conversations: one per chosen path from a first message to a leaf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import written

# A turn reads "<turn ROLE>TEXT</turn>". Roles and texts write "~", "<" and ">" as the pairs below, so none can hold a control string.
OPENING, CLOSING = "<turn ", "</turn>"
ESCAPES = (("~", "~0"), ("<", "~1"), (">", "~2"))
TREE = ["tree_id", "node_id"]


def escape(text: Column) -> Column:
    for plain, written_as in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written_as))
    return text


def unescape(text: Column) -> Column:
    for plain, written_as in reversed(ESCAPES):
        text = F.replace(text, F.lit(written_as), F.lit(plain))
    return text


def threads(turns: DataFrame) -> DataFrame:
    """Plain conversations, ``conv_id, turn, role, text``, as trees in which each row answers the one before.

    Rows of one turn follow each other by role and text. Rows without a ``conv_id`` are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.where("conv_id is not null").select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("node_id"), "role", "text")
    return rows.withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1)).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best paths of every tree: ``tree_id, leaf_id, rank, path_score, node_id, height``, one row per message on a path.

    ``messages`` has ``tree_id``, ``node_id`` (unique in its tree),
    ``parent_id`` (null for a first message) and ``score``. A path's score is
    the mean over its messages, a null counting as 0; ties go to the longer
    path, then to the smaller leaf. ``height`` counts replies up from the
    leaf. A message whose parent is missing begins a path. Messages in a
    circle of replies are on no path, and neither are answers to them.

    The self-joins double their reach: after ``n`` of them each message knows
    its ancestor ``2^n`` replies up, so a thread of thousands of replies takes
    a dozen. Only ids travel; texts are not touched.
    """
    nodes = messages.where("tree_id is not null and node_id is not null").select(*TREE, "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("here"))
    reach = written(
        nodes.join(known, ["tree_id", "parent_id"], "left")
        .select(*TREE, F.when(F.col("here"), F.col("parent_id")).alias("above"), "total", F.lit(1).cast("long").alias("size")),
        "replies",
    )
    leaves = nodes.select(*TREE).join(nodes.select("tree_id", F.col("parent_id").alias("node_id")), TREE, "left_anti")
    count, steps = reach.count(), [reach]
    while 2 ** (len(steps) - 1) <= count and not reach.where("above is not null").isEmpty():
        further = reach.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("next"), F.col("total").alias("more"), F.col("size").alias("longer"))
        reach = written(
            reach.join(further, ["tree_id", "above"], "left")
            .select(*TREE, F.col("next").alias("above"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), (F.col("size") + F.coalesce("longer", F.lit(0))).alias("size")),
            "replies",
        )
        steps.append(reach)
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), F.desc("size"), "node_id")
    paths = (
        reach.where("above is null").join(leaves, TREE).withColumn("path_score", F.col("total") / F.col("size"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
        .select("tree_id", F.col("node_id").alias("leaf_id"), "rank", "path_score", "node_id", F.lit(0).cast("long").alias("height"))
    )
    for n in reversed(range(len(steps) - 1)):
        up = steps[n].where("above is not null").select(*TREE, "above")
        higher = paths.join(up, TREE).select("tree_id", "leaf_id", "rank", "path_score", F.col("above").alias("node_id"), (F.col("height") + 2**n).alias("height"))
        paths = written(paths.union(higher), "paths")
    return paths


def conversations(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Each of the best paths as one conversation: ``tree_id, leaf_id, rank, path_score, segments``.

    ``segments`` holds the formatted text in order, in parts with a flag
    ``loss``, true for what an assistant says; joined, the parts are the
    conversation. ``messages`` also has ``role`` and ``text``; a null in them
    counts as empty.
    """
    said = messages.select(*TREE, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turns = best_paths(messages, keep).join(said, TREE).groupBy("tree_id", "leaf_id", "rank", "path_score").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("place"), "role", "text"))).alias("turns")
    )
    form = lambda turn: F.array(
        part(F.concat(F.lit(OPENING), escape(turn["role"]), F.lit(">")), F.lit(False)),
        part(escape(turn["text"]), turn["role"] == "assistant"),
        part(F.lit(CLOSING), F.lit(False)),
    )
    return turns.select("tree_id", "leaf_id", "rank", "path_score", F.flatten(F.transform("turns", form)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    turns = F.filter(F.split(text, CLOSING, -1), lambda turn: turn != "")
    inner = lambda turn: F.substring(turn, F.lit(len(OPENING) + 1), F.length(turn))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(inner(t), ">", 1)).alias("role"), unescape(F.substring_index(t, ">", -1)).alias("text"),
    ))
