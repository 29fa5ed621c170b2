"""Reply trees to training conversations, with DataFrame functions only.

Messages point to the message they answer. Repeated self-joins double how far each pointer
reaches, so a thread of a thousand turns takes ten joins. Every path from a root to a leaf
is a branch; the branches of a root are ranked by score, and each chosen one becomes a
conversation in the chat template

    <|im_start|>ROLE
    TEXT<|im_end|>

in which texts can't forge a turn: where a text holds "<|", a backslash is put between the
two characters, and one more where there are backslashes already. Undoing it gives back
the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import use_shared_checkpoints

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_chain(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A table of turns as messages that each answer the turn before.

    Returns root (the key), message_id, parent_id, role, text and score. Rows of a key are
    ordered by turn, a null turn last, then by role and text; repeated rows are turns of
    their own. A null role or text is empty, a row without a key is left out."""
    rows = turns.select(
        F.col(key).alias("root"), F.col(turn).alias("_turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).filter("root is not null")
    place = F.row_number().over(Window.partitionBy("root").orderBy(F.asc_nulls_last("_turn"), "role", "text")).cast("long")
    numbered = rows.withColumn("_place", place)
    return numbered.select(
        "root", F.struct("root", "_place").alias("message_id"),
        F.when(F.col("_place") > 1, F.struct("root", (F.col("_place") - 1).alias("_place"))).alias("parent_id"),
        "role", "text", F.lit(1.0).alias("score"),
    )


def ranked_branches(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every branch with its rank, and the pointers that lead up it.

    The first table has leaf, top, depth (messages above the leaf), score (the sum along the
    branch) and rank (from 1 within a top message, the highest score first, then the smaller
    leaf). Of the others, the k-th has message_id and up, the message 2**k above it.
    A message whose parent isn't there is a root. Messages that answer each other in a
    circle have no root and belong to no branch."""
    use_shared_checkpoints(messages.sparkSession)
    links = messages.select("message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = links.select(F.col("message_id").alias("up"))
    reach = links.join(known, F.col("parent_id") == F.col("up"), "left").select(
        "message_id", "up", F.col("score").alias("total"), F.when(F.col("up").isNotNull(), 1).otherwise(0).cast("long").alias("depth"),
        F.coalesce("up", "message_id").alias("top"),
    ).checkpoint()
    leaves = links.select("message_id").join(links.select(F.col("parent_id").alias("message_id")), "message_id", "left_anti")
    pointers = []
    longest = max(1, messages.count()).bit_length() + 1
    while len(pointers) < longest and not (open_ends := reach.filter("up is not null")).isEmpty():
        pointers.append(open_ends.select("message_id", "up"))
        above = reach.select(
            F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"),
            F.col("depth").alias("_depth"), F.col("top").alias("_top"),
        )
        moved = open_ends.join(above, "up", "left").select(
            "message_id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.coalesce("_top", "top").alias("top"),
        )
        reach = moved.unionByName(reach.filter("up is null")).checkpoint()
    branches = reach.filter("up is null").join(leaves, "message_id")
    rank = F.row_number().over(Window.partitionBy("top").orderBy(F.desc("total"), "message_id"))
    return branches.select(F.col("message_id").alias("leaf"), "top", "depth", F.col("total").alias("score"), rank.alias("rank")), pointers


def format_branches(messages: DataFrame, branches_per_root: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best branches of each root as conversations in the chat template.

    ``messages`` has root, message_id (unique), parent_id, role, text and score. Returns
    root, leaf, rank, formatted and loss_spans: start and end, in code points, of the
    texts that ``trained_role`` says, which are what a model is trained on."""
    branches, pointers = ranked_branches(messages)
    chosen = branches.filter(F.col("rank") <= branches_per_root)
    members = chosen.select("leaf", "rank", F.col("leaf").alias("message_id"), F.col("depth").alias("place"))
    for k, pointer in enumerate(pointers):
        members = members.unionByName(
            members.join(pointer, "message_id").select("leaf", "rank", F.col("up").alias("message_id"), (F.col("place") - 2**k).alias("place"))
        ).checkpoint()  # the plan would double with every pointer
    turns = members.join(messages.select("root", "message_id", "role", "text"), "message_id")
    head = F.concat(F.lit(START), escaped(F.regexp_replace("role", "\n", " ")), F.lit("\n"))
    turns = turns.select(
        "root", "leaf", "rank", "place", F.length(head).alias("_head"), F.length(escaped("text")).alias("_said"),
        (F.col("role") == trained_role).alias("_trained"), F.concat(head, escaped("text"), F.lit(f"{END}\n")).alias("_part"),
    )
    before = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("_part")).over(before), F.lit(0)) + F.col("_head")
    spans = turns.withColumn("_start", start).groupBy("root", "leaf", "rank").agg(
        F.sort_array(F.collect_list(F.struct("place", "_part", "_trained", "_start", (F.col("_start") + F.col("_said")).alias("_end")))).alias("_parts")
    )
    trained = F.filter("_parts", lambda p: p["_trained"])
    return spans.select(
        "root", "leaf", "rank", F.array_join("_parts._part", "").alias("formatted"),
        F.transform(trained, lambda p: F.struct(p["_start"].alias("start"), p["_end"].alias("end"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    end = len(f"{END}\n")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - end)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
