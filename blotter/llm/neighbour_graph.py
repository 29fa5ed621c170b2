"""Nearest neighbours by inner product, with a neighbour graph built by NN-descent.

A forest of random hyperplanes puts similar vectors into common leaves, which gives every
vector its first neighbours. NN-descent then improves them: a join brings each vector's
neighbours together, from both ends of the links, and these neighbours of neighbours are
compared with one another. A query walks the finished graph greedily: the best vectors
found so far lead to their neighbours, until the rounds are over. What it found is ranked
by the exact inner product.

Vectors travel as one byte per component and a scale; only the final ranking reads the originals. Every
vector is in the graph. The split points of the forest come from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import use_shared_checkpoints

# Vectors of a leaf, about; rows that the split points are taken from, at most.
LEAF, SAMPLE = 800, 20_000
TREES, LEAF_NEIGHBOURS = 16, 12
# Links kept for each vector, and links to it that are followed back.
LINKS, BACK_LINKS = 32, 24
DESCENTS, FOUND_TOGETHER = 2, 6
# Vectors a query keeps as it walks, rounds it walks, and vectors it ranks exactly.
BEAM, ROUNDS, RANKED = 100, 4, 60
LINK, ENDS = "id long, other long, score float", ("id", "other", "score")


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """id and vector; without keys and vectors that are null, zero or hold a null or non-finite component."""
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).filter("id is not null and vector is not null").filter(fine)


def as_codes(rows: DataFrame) -> DataFrame:
    """id and code: the components as single bytes after the vector's own scale, so that one
    long vector doesn't round the others to nothing."""

    def encoded(vector: np.ndarray) -> bytes:
        own = np.asarray(vector, float)
        largest = np.abs(own).max()
        return np.float32(np.clip(largest / 127, 1e-15, 1e15)).tobytes() + np.rint(own / largest * 127).astype(np.int8).tobytes()

    @F.pandas_udf("binary")
    def code(vectors: pd.Series) -> pd.Series:
        return vectors.map(encoded)

    return rows.select("id", code("vector").alias("code"))


def matrix(codes: Iterable[bytes]) -> np.ndarray:
    """The vectors of ``codes``, one a row."""
    codes = list(codes)
    packed = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    return packed[:, 4:] * np.ascontiguousarray(packed[:, :4]).view(np.float32)


def table_of(columns: tuple[str, ...], parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """One table from many short ones, each given as its columns."""
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts, strict=True)), strict=True)))


def best(links: DataFrame, n: int, of: str = "id") -> DataFrame:
    """The ``n`` links of highest score for each ``of``, each other end once."""
    once = links.groupBy(of, "other").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy(of).orderBy(F.desc("score"), "other"))
    return once.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def _closest(ids: np.ndarray, codes: np.ndarray, n: int, floors: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """id, other and score: for each vector its ``n`` nearest among the others, if nearer than its floor."""
    scores = codes @ codes.T
    np.fill_diagonal(scores, -np.inf)
    n = min(n, len(ids) - 1)
    top = np.argpartition(-scores, n - 1, 1)[:, :n] if n else np.zeros((len(ids), 0), int)
    found = np.take_along_axis(scores, top, 1)
    keep = found > (-np.inf if floors is None else floors[:, None])
    return np.repeat(ids, n)[keep.ravel()], ids[top][keep], found[keep]


def first_links(codes: DataFrame, count: int) -> DataFrame:
    """The nearest vectors of each one within its leaves."""
    depth = max(0, int(np.ceil(np.log2(max(1, count) / LEAF))))
    trees, wanted = (TREES, LEAF_NEIGHBOURS) if depth else (1, LINKS)
    sample = codes.filter(F.xxhash64("id") / F.lit(2.0**64) + F.lit(0.5) <= min(1.0, SAMPLE / 2 / max(1, count))).limit(SAMPLE).collect()
    points = matrix([r["code"] for r in sorted(sample, key=lambda r: r["id"])]) if sample else np.zeros((1, 1), np.float32)
    rng = np.random.default_rng(3)
    planes = rng.normal(size=(trees, max(1, depth), points.shape[1])).astype(np.float32)
    # Per tree and level, the median of each branch: a leaf is the path of sides taken.
    medians, sides = np.zeros((trees, max(1, depth), 1 << depth), np.float32), np.zeros((trees, len(points)), int)
    for tree in range(trees):
        for level in range(depth):
            along = points @ planes[tree, level]
            for branch in np.unique(sides[tree]):
                medians[tree, level, branch] = np.median(along[sides[tree] == branch])
            sides[tree] = 2 * sides[tree] + (along > medians[tree, level, sides[tree]])
    forest = codes.sparkSession.sparkContext.broadcast((planes, medians))

    @F.pandas_udf("array<long>")
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes, medians = forest.value
        for batch in batches:
            own, out = matrix(list(batch)), []
            for tree in range(trees):
                side = np.zeros(len(own), int)
                for level in range(depth):
                    side = 2 * side + (own @ planes[tree, level] > medians[tree, level, side])
                out.append(side * trees + tree)
            yield pd.Series(list(np.stack(out, 1)), dtype=object)

    held = codes.select("id", "code", F.explode(leaves("code")).alias("leaf"))
    # Equal vectors share all their leaves; a leaf that they overfill is dealt out in parts.
    sizes = held.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("_parts"))
    held = held.join(sizes, "leaf").withColumn("part", F.pmod(F.xxhash64("id", "leaf"), F.col("_parts")))

    def within(leaf: pd.DataFrame) -> pd.DataFrame:
        return table_of(ENDS, [_closest(leaf["id"].to_numpy(), matrix(leaf["code"]), wanted)])

    return held.select("id", "code", "leaf", "part").groupBy("leaf", "part").applyInPandas(within, LINK)


def hoods(links: DataFrame, codes: DataFrame) -> DataFrame:
    """id, others, codes and floors: the vectors linked with each one, either way, and itself.

    Vectors linked both ways are in there twice. Their floor is the score that a new link of
    theirs has to exceed."""
    back = links.select(F.col("other").alias("id"), F.col("id").alias("other"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("id", "other")))
    back = back.withColumn("_place", place).filter(F.col("_place") <= BACK_LINKS).drop("_place")
    full = links.groupBy("id").agg(F.count("*").alias("_n"), F.min("score").alias("_least"))
    floors = full.select("id", F.when(F.col("_n") >= LINKS, F.col("_least")).alias("_floor"))
    held = codes.join(floors, "id", "left").select(
        F.col("id").alias("other"), "code", F.coalesce("_floor", F.lit(float("-inf"))).cast("float").alias("floor")
    )
    itself = codes.select("id", F.col("id").alias("other"))
    both = links.select("id", "other").unionByName(back).unionByName(itself)
    hood = both.join(held, "other").groupBy("id").agg(F.collect_list(F.struct("other", "code", "floor")).alias("_hood"))
    return hood.select("id", F.col("_hood.other").alias("others"), F.col("_hood.code").alias("codes"), F.col("_hood.floor").alias("floors"))


def descend(links: DataFrame, codes: DataFrame) -> DataFrame:
    """The links after comparing the vectors of each hood with one another."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for others, own, floors in zip(batch["others"], batch["codes"], batch["floors"], strict=True):
                ids, first = np.unique(others, return_index=True)
                found.append(_closest(ids, matrix(own[first]), FOUND_TOGETHER, floors[first]))
            if found:
                yield table_of(ENDS, found)

    return best(links.unionByName(hoods(links, codes).drop("id").mapInPandas(together, LINK)), LINKS)


def walk(graph: DataFrame, links: DataFrame, codes: DataFrame, queries: DataFrame) -> DataFrame:
    """query, other and score of the best vectors that each query (a vector's id) finds."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for query, own, floor, others, near in zip(batch["query"], batch["own"], batch["floor"], batch["others"], batch["codes"], strict=True):
                scores = matrix(near) @ matrix([own])[0]
                keep = (scores > floor) & (others != query)
                found.append((np.full(keep.sum(), query), others[keep], scores[keep]))
            if found:
                yield table_of(("query", "other", "score"), found)

    def furthest_kept(found: DataFrame) -> DataFrame:
        """Adds floor, the score that a vector has to exceed to be among a query's best."""
        whole = Window.partitionBy("query")
        full = F.when(F.count("*").over(whole) >= BEAM, F.min("score").over(whole))
        return found.withColumn("floor", F.coalesce(full, F.lit(float("-inf"))).cast("float"))

    own = codes.join(queries.select("id"), "id", "left_semi").select(F.col("id").alias("query"), F.col("code").alias("own")).checkpoint()
    start = links.withColumnRenamed("id", "query").join(own, "query").withColumn("seen", F.lit(False))
    found = furthest_kept(start).checkpoint()
    for _ in range(ROUNDS):
        ahead = found.filter("not seen").select("query", "own", "floor", F.col("other").alias("id"))
        more = ahead.join(graph, "id").select("query", "own", "floor", "others", "codes").mapInPandas(expand, "query long, other long, score float")
        before = found.select("query", "other", "score", F.lit(True).alias("seen"))
        both = before.unionByName(more.withColumn("seen", F.lit(False)))
        once = both.groupBy("query", "other").agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "other"))
        kept = once.withColumn("_place", place).filter(F.col("_place") <= BEAM).drop("_place")
        found = furthest_kept(kept.join(own, "query")).checkpoint()
    return found.select("query", "other", "score")


def merge_equal(rows: DataFrame, n: int) -> DataFrame:
    """id, vector and holders: every different vector once, under the smallest id that has
    it, with the ``n`` smallest such ids. Spark limits the groups before it moves them."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.withColumn("_place", place).filter(F.col("_place") <= n)
    return first.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("holders")).select("id", "vector", "holders")


def nearest(vectors: DataFrame, queries: DataFrame, n: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: for each of ``queries`` the ``n`` nearest vectors found.

    ``queries`` are rows of ``vectors``, by their key; a query isn't its own neighbour. Nearness
    is the inner product in double precision, ties go to the smaller key. Vectors that are
    null, zero or hold a null or non-finite component take no part. All vectors have the
    same length, and keys are unique. Equal vectors are one vertex of the graph, and queries
    with equal vectors one search."""
    use_shared_checkpoints(vectors.sparkSession)
    rows = usable(vectors, key, vector)
    # One more than asked for, as a query may be among them itself.
    different = merge_equal(rows, n + 1).checkpoint()
    codes = as_codes(different).checkpoint()
    links = best(first_links(codes, codes.count()), LINKS).checkpoint()
    for _ in range(DESCENTS):
        links = descend(links, codes).checkpoint()
    graph = hoods(links, codes).checkpoint()

    asked = rows.join(queries.select(F.col(key).alias("id")), "id", "left_semi").withColumnRenamed("id", "query_id")
    asked = asked.join(different.select("vector", F.col("id").alias("query")), "vector").select("query_id", "query").checkpoint()
    searches = asked.select("query").distinct()
    found = best(walk(graph, links, codes, searches.select(F.col("query").alias("id"))), RANKED, "query")
    doubles = different.select("id", F.transform("vector", lambda x: x.cast("double")).alias("vector"), "holders")
    itself = searches.withColumn("other", F.col("query"))
    pairs = found.select("query", "other").unionByName(itself).join(doubles.select(F.col("id").alias("query"), F.col("vector").alias("_q")), "query")
    pairs = pairs.join(doubles.select(F.col("id").alias("other"), F.col("vector").alias("_v"), "holders"), "other")
    product = F.aggregate(F.zip_with("_q", "_v", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    ranked = pairs.select("query", product.alias("score"), "holders").select("query", "score", F.explode("holders").alias("vec_id"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    ranked = ranked.withColumn("_place", place).filter(F.col("_place") <= n + 1)
    # Nearest first: by falling score, then by rising key.
    lists = ranked.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda m: m["vec_id"] != F.col("query_id")), 1, n)
    answers = asked.join(lists, "query").select("query_id", F.posexplode(others).alias("_at", "_near"))
    return answers.select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_near.vec_id").alias("vec_id"), (-F.col("_near.far")).alias("score"))
