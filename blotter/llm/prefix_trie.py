"""How far conversations share their openings: a prefix trie with counts.

Every distinct beginning of a conversation is a node. Its digest is the exclusive or of
hashes of its numbered turns, so a running window gives those of all beginnings at once, and
grouping by digest gives the nodes with their number of conversations.

What a node says about all that lies below it is summed in shards. Nodes that more than
about the square root of all conversations share are the trunk, which no shard could hold
together with what hangs from it; each branch below the trunk goes to one shard whole, and
the trunk, with the sums of its branches, is the last shard. Within a shard, digests get the
slots of a minimal perfect hash, all columns are flat arrays in slot order, and sums move
from slot to parent slot, the deepest nodes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import use_shared_checkpoints

WORDS = r"[^\x20\x09-\x0D]+"
DIGEST, PARENT = ["_a", "_b"], ["_pa", "_pb"]
# Ids that are joined to one text before they are hashed: 2**16 at most.
CHUNK_BITS = 16


class SlotTable:
    """A minimal perfect hash: n distinct digests (rows of two 64-bit numbers) to 0..n-1.

    Digests that share their place on one level move to the next. Every slot remembers its
    digest, so a digest that isn't in the table is told from those that are."""

    def __init__(self, digests: np.ndarray):
        self.levels, self.digests = [], np.zeros_like(digests)
        left, first = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, first + np.cumsum(alone) - 1, -1)
            found = slots[place]
            self.levels.append(slots)
            self.digests[found[found >= 0]] = left[found >= 0]
            left, first = left[found < 0], first + int(alone.sum())

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) + digests[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for one that the table doesn't have."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            ask = np.flatnonzero(found < 0)
            found[ask] = slots[self._place(digests[ask], level, len(slots))]
        if len(self.digests):
            found[(self.digests[found] != digests).any(axis=1)] = -1
        return found


def sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds up children, leaves and saved words of all nodes of a shard.

    These columns come with what lies outside the shard. parent_id is set for nodes whose
    parent is in the shard."""
    digests = lambda names: nodes[names].to_numpy(np.int64).view(np.uint64)
    table = SlotTable(digests(DIGEST))
    slot = table.slots(digests(DIGEST))
    flat = {}
    for name in ("_id", "depth", "n_convs", "_words", "n_children", "n_leaves", "saved_tokens"):
        flat[name] = np.zeros(len(nodes), np.int64)
        flat[name][slot] = nodes[name]
    parent = np.full(len(nodes), -1)
    parent[slot] = np.where(nodes["depth"] > 0, table.slots(digests(PARENT)), -1)
    inner = parent >= 0
    flat["n_children"] += np.bincount(parent[inner], minlength=len(nodes))
    flat["n_leaves"] += flat["n_children"] == 0
    flat["saved_tokens"] += (flat["n_convs"] - 1) * flat["_words"]
    below = np.flatnonzero(inner)
    below = below[np.argsort(-flat["depth"][below], kind="stable")]
    for level in np.split(below, np.flatnonzero(np.diff(flat["depth"][below])) + 1):
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(flat[name], parent[level], flat[name][level])
    sums = {name: flat[name][slot] for name in ("n_children", "n_leaves", "saved_tokens")}
    above = pd.Series(flat["_id"][parent[slot]], nodes.index, "Int64").mask(~inner[slot])
    return nodes.assign(**sums, _parent=above)


def _summed(nodes: DataFrame, shard) -> DataFrame:
    sharded = nodes.withColumn("_parent", F.lit(None).cast("long"))
    return sharded.groupBy(shard.alias("_shard")).applyInPandas(sum_subtrees, sharded.schema)


def _digests_of_ends(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids of each node. Rows are sorted by node, then by their ids."""
    node, digest = None, None
    for part in chunks:
        done = []
        for a, b, ids in zip(part["_a"], part["_b"], part["_ids"], strict=True):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*DIGEST, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*DIGEST, "ends_sha256"])


def beginnings(turns: DataFrame, keys: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """_id (the conversation), depth, digests of the beginning and of the one before it, and
    the words of its last turn; also the empty beginning of every conversation of ``keys``."""
    rows = turns.select(
        F.col(key).cast("long").alias("_id"), F.col(turn).alias("_turn"),
        F.coalesce(role, F.lit("")).alias("_role"), F.coalesce(text, F.lit("")).alias("_text"),
    ).filter("_id is not null")
    within = Window.partitionBy("_id").orderBy(F.asc_nulls_first("_turn"), "_role", "_text")
    placed = rows.withColumn("depth", F.row_number().over(within).cast("long"))
    own = [F.xxhash64(F.lit(seed), "depth", "_role", "_text").alias(name) for seed, name in enumerate(DIGEST)]
    hashed = placed.select("_id", "depth", *own, F.regexp_count("_text", F.lit(WORDS)).cast("long").alias("_words"))
    so_far = Window.partitionBy("_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.select("_id", "depth", "_words", *DIGEST, *[F.bit_xor(d).over(so_far).alias(f"{d}_all") for d in DIGEST])
    full = running.select("_id", "depth", *[F.col(f"{d}_all").alias(d) for d in DIGEST], *[F.col(f"{d}_all").bitwiseXOR(F.col(d)).alias(p) for d, p in zip(DIGEST, PARENT)], "_words")
    nothing = F.lit(0).cast("long")
    every = keys.select(F.col(key).cast("long").alias("_id")).unionByName(rows.select("_id")).filter("_id is not null").distinct()
    return every.select("_id", *[nothing.alias(c) for c in ("depth", *DIGEST, *PARENT, "_words")]).unionByName(full)


def build(turns: DataFrame, keys: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The trie of all conversations, one row a node.

    ``key`` is a whole number. Rows of a conversation are taken by turn, null turns first,
    equal ones by role and text; a null role or text is empty, rows without a key are left
    out. ``keys`` adds conversations that have no turn. Returns the key (the smallest
    conversation that begins so), depth (turns from the start; 0 for the root), parent_ and
    the key (null for the root), n_convs, n_children, n_leaves and saved_tokens (words of
    the subtree's turns that needn't be computed again, as another conversation has them)
    and ends_sha256 (of the ids, ascending and with commas, of the conversations that end
    here). Without any conversation there is no node. Other columns are ignored. The turns
    of one conversation are hashed in order by one task, which holds none of them."""
    use_shared_checkpoints(turns.sparkSession)
    starts = beginnings(turns, keys, key, turn, role, text).checkpoint()
    nodes = starts.groupBy(*DIGEST).agg(
        F.min("_id").alias("_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", *PARENT, "_words")]
    ).checkpoint()
    # Every conversation has the root, which has all of them.
    size = nodes.agg(F.count("*"), F.coalesce(F.max("n_convs"), F.lit(0))).first()
    shards, shared = isqrt(size[0]) // 4 + 1, isqrt(size[1])
    trunk = nodes.filter(F.col("n_convs") > shared)
    shallowest = F.min(F.struct("depth", *DIGEST)).alias("_branch")
    branch = starts.join(trunk.select(*DIGEST), DIGEST, "left_anti").groupBy("_id").agg(shallowest)
    sums = ("n_children", "n_leaves", "saved_tokens")
    none = {c: F.lit(0).cast("long") for c in sums}
    below = nodes.filter(F.col("n_convs") <= shared).join(branch, "_id").withColumns(none)
    at_trunk = F.col("depth") == F.col("_branch.depth")
    shard = F.pmod(F.xxhash64("_branch._a", "_branch._b"), F.lit(shards))
    branches = _summed(below.withColumns({"_shard_id": shard, "_lowest": at_trunk}).drop("_branch"), F.col("_shard_id")).drop("_shard_id").checkpoint()

    hanging = branches.filter("_lowest").groupBy(*[F.col(p).alias(d) for d, p in zip(DIGEST, PARENT)]).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    loaded = trunk.join(hanging, DIGEST, "left").fillna(0, list(sums))
    top = _summed(loaded, F.lit(0)).checkpoint()
    holders = top.select(*[F.col(d).alias(p) for d, p in zip(DIGEST, PARENT)], F.col("_id").alias("_holder"))
    lower = branches.join(holders, PARENT, "left").withColumn("_parent", F.coalesce("_parent", "_holder"))

    last = starts.groupBy("_id").agg(F.max(F.struct("depth", *DIGEST)).alias("_end")).select("_id", "_end.*")
    listed = last.groupBy(*DIGEST, F.shiftright("_id", CHUNK_BITS).alias("_chunk")).agg(F.array_join(F.sort_array(F.collect_list("_id")), ",").alias("_ids"))
    ends = listed.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "_chunk").mapInPandas(_digests_of_ends, "_a long, _b long, ends_sha256 string")
    columns = ["_id", "depth", "_parent", "n_convs", *sums, *DIGEST]
    found = lower.select(*columns).unionByName(top.select(*columns)).join(ends, DIGEST, "left")
    return found.select(
        F.col("_id").alias(key), "depth", F.col("_parent").alias(f"parent_{key}"), "n_convs", *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
