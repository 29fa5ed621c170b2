"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. A document's set is its distinct word shingles, as 64-bit hashes. Equal sets collapse to
   the smallest document before anything else, so that thousands of copies cost one row.
2. SuperMinHash gives each shingle a random permutation of the signature's slots; the step
   at which a slot is reached is the whole part of its rank. Ranks of different slots are
   correlated, which lowers the variance, and the walk stops once no later step can lower
   any slot: after one or two steps for most documents.
3. Documents that agree in all slots of a band meet in a bucket. Each is first compared with
   the smallest document of its buckets that looks most alike; what still lies in different
   components then is compared pair by pair, within a bucket and where a bound on the
   sets' difference allows a link. Copies of one text are thus joined without listing
   their pairs, and texts that are merely similar are left out early. A large bucket is
   dealt into parts, and every two parts meet in a task of their own.
4. Every link is confirmed on the full sets, and union-find gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import with_fields
from blotter.operators.components import connected
from blotter.session import use_shared_checkpoints

SHINGLE = 5
# Links are 100 * intersection >= PERCENT * union, and no percentage may be under LEAST_PERCENT.
PERCENT, LEAST_PERCENT = 85, 80
SLOTS = 256
# 100 bands of 10 slots miss a pair of similarity 0.85 about once in 400,000, but one of 0.8
# once in 2,000, as bands share slots. For links under PERCENT the first 8 slots of each band
# count, which miss a pair of 0.8 about once in 130,000.
BANDS, BAND_SLOTS, SHORT_BAND_SLOTS = 100, 10, 8
# Bins of a set whose numbers of shingles are kept as even or odd.
PARITIES = 1024
# Documents of a bucket that one task compares with as many others, about.
DEALT = 2000
# Elements walked together; signatures of parts combine by their minimum.
WALKED = 4096

_RANDOM = np.random.default_rng(20_011)
_BYTE_CODES = _RANDOM.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SLOTS = np.array([_RANDOM.permutation(SLOTS)[:BAND_SLOTS] for _ in range(BANDS)])
_BAND_CODES = _RANDOM.integers(0, 2**63, (BANDS, BAND_SLOTS), np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_POWERS = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of x."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.append(np.uint64(1), np.full(2 * n, _BASE, np.uint64)), dtype=np.uint64)
    return _POWERS


def word_hashes(text: str | None, breaks: np.ndarray = _SPACE) -> np.ndarray:
    """A 64-bit hash of each word. Words are what stands between bytes marked in ``breaks``,
    ASCII white space by default, with A-Z in lower case."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    in_word = np.zeros(len(raw) + 2, bool)
    in_word[1:-1] = ~breaks[raw]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Bytes are weighted by how far they are from the word's end, so equal words have equal sums.
    offset = np.repeat(ends, ends - starts) - np.flatnonzero(in_word[1:-1]) - 1
    values = _BYTE_CODES[raw[in_word[1:-1]]] * _powers(int((ends - starts).max()) + 1)[offset]
    first = np.cumsum(ends - starts) - (ends - starts)
    return mixed(np.add.reduceat(values, first) + (ends - starts).astype(np.uint64))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a text, sorted; all its words as one if they are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    sums = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        sums = mixed(sums + words[i : len(words) - size + 1 + i] + _STEP)
    return np.unique(sums)


def signature(elements: np.ndarray) -> np.ndarray:
    """The SuperMinHash of a non-empty set: per slot, the lowest rank any element has there."""
    best = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), WALKED):
        state = elements[start : start + WALKED]
        rows = np.arange(len(state))
        order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(state), 1))
        for step in range(SLOTS):
            if int(best.max()) >> 48 < step:
                break  # no later step can lower a slot
            state = mixed(state + _STEP)
            swap = step + ((state & np.uint64(0xFFFF)) * np.uint64(SLOTS - step) >> np.uint64(16)).astype(np.intp)
            slot = order[rows, swap]
            order[rows, swap] = order[:, step]
            np.minimum.at(best, slot, (np.uint64(step) << np.uint64(48)) | (state >> np.uint64(16)))
    return best


def _sketch(text: str | None, size: int, used: int) -> tuple:
    elements = shingles(text, size)
    if not len(elements):
        return 0, 0, 0, None, None
    slots = mixed(signature(elements))
    odd = np.bincount((elements >> np.uint64(54)).astype(np.intp), minlength=PARITIES).astype(np.uint8) & 1
    bands = ((slots[_BAND_SLOTS[:, :used]] >> np.uint64(8)) * _BAND_CODES[:, :used]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    total = elements.sum(dtype=np.uint64).view(np.int64)
    other = mixed(elements ^ _STEP).sum(dtype=np.uint64).view(np.int64)
    return len(elements), int(total), int(other), np.packbits(odd).view(np.int64), mixed(bands).view(np.int64)


def sketches(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """key, n_shingles, digest_a and digest_b of the set, parities and bands."""
    used = BAND_SLOTS if percent >= PERCENT else SHORT_BAND_SLOTS

    @F.pandas_udf("n_shingles long, digest_a long, digest_b long, parities array<long>, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [_sketch(t, size, used) for t in texts]
            yield pd.DataFrame(rows, columns=["n_shingles", "digest_a", "digest_b", "parities", "bands"])

    fields = ("n_shingles", "digest_a", "digest_b", "parities", "bands")
    return with_fields(docs.select(F.col(key).alias("key"), F.col(text).alias("_text")), sketch(F.col("_text")), *fields).drop("_text")


def bits_apart(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(PARITIES // 64)), F.lit(0))


def may_link(a: Column, b: Column, percent: int) -> Column:
    """False only if two sets can't be linked: sets with different parities of a bin differ
    in that bin, so they differ in as many shingles as they have different parities."""
    sizes = a["n_shingles"] + b["n_shingles"]
    ratio = 100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"])
    return ratio & ((100 + percent) * bits_apart(a["parities"], b["parities"]) <= (100 - percent) * sizes)


def full_sets(docs: DataFrame, keys: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """key and shingles, the whole set, of the documents in ``keys``."""

    @F.pandas_udf("array<long>")
    def full_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(t, size).view(np.int64) for t in texts], dtype=object)

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("_text")).join(keys.select("key").distinct(), "key", "left_semi")
    return texts.select("key", full_set("_text").alias("shingles")).checkpoint()


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a and b) whose full sets are linked."""
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("_a")), "a")
    both = both.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("_b")), "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.filter(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def pairs_in_buckets(members: DataFrame, percent: int) -> DataFrame:
    """a and b, the smaller key first: members of one band that lie in different components
    and may be linked. ``members``: band, key, component, n_shingles and parities."""
    parts = members.groupBy("band").agg(F.ceil(F.count("*") / DEALT).cast("int").alias("_parts"))
    row = F.struct("key", "component", "n_shingles", "parities")
    dealt = members.join(parts, "band").withColumn("_part", F.pmod(F.xxhash64("key", "band"), F.col("_parts")).cast("int"))
    left = dealt.select("band", F.col("_part").alias("p"), F.explode(F.sequence("_part", F.col("_parts") - 1)).alias("q"), row.alias("x"))
    right = dealt.select("band", F.explode(F.sequence(F.lit(0), "_part")).alias("p"), F.col("_part").alias("q"), row.alias("y"))
    x, y = F.col("x"), F.col("y")
    met = left.join(right, ["band", "p", "q"]).filter((F.col("p") < F.col("q")) | (x["key"] < y["key"]))
    apart = met.filter((x["component"] != y["component"]) & may_link(x, y, percent))
    return apart.select(F.least(x["key"], y["key"]).alias("a"), F.greatest(x["key"], y["key"]).alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """key, n_shingles, component_id and kept for each row of ``docs``.

    Two documents are linked if their shingle sets share ``percent`` (80 or more) of their
    union; component_id is the smallest key reachable over links, kept whether that is the
    document itself. A document without words has 0 shingles and is linked with nothing.
    Keys are unique numbers; a row without a key is left out."""
    if percent < LEAST_PERCENT:
        raise ValueError(f"the bands find links of {LEAST_PERCENT} percent and more")
    use_shared_checkpoints(docs.sparkSession)
    docs = docs.filter(F.col(key).isNotNull())
    all_docs = sketches(docs, key, text, size, percent).checkpoint()
    same_set = ["n_shingles", "digest_a", "digest_b"]
    filled = all_docs.filter("n_shingles > 0")
    firsts = filled.groupBy(*same_set).agg(F.min("key").alias("first"))
    distinct = filled.join(firsts.select(F.col("first").alias("key")), "key", "left_semi")

    # Buckets of two or more, with the smallest document of each.
    entries = distinct.select("key", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("key").alias("lowest"), F.max("key").alias("_last")).filter("lowest < _last")
    members = entries.join(shared.select("band", "lowest"), "band").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        ends = pairs.select(F.explode(F.array("a", "b")).alias("key"))
        return alike(pairs, full_sets(docs, ends, key, text, size), percent).checkpoint()

    sized = distinct.select("key", "n_shingles", "parities")
    own, other = F.struct("n_shingles", "parities").alias("own"), F.struct("n_shingles", "parities").alias("other")
    stars = members.filter("key != lowest").select("key", "lowest").distinct()
    stars = stars.join(sized.select("key", own), "key").join(sized.select(F.col("key").alias("lowest"), other), "lowest")
    stars = stars.filter(may_link(F.col("own"), F.col("other"), percent))
    closest = F.struct(bits_apart(F.col("own.parities"), F.col("other.parities")), "lowest")
    links = confirmed(stars.groupBy(F.col("key").alias("a")).agg(F.min_by("lowest", closest).alias("b")))

    # What is left: pairs of one bucket that lie in different components so far.
    grouped = members.select("key", "band").join(connected(links).withColumnRenamed("node", "key"), "key", "left")
    grouped = grouped.select("key", "band", F.coalesce("component", "key").alias("component")).checkpoint()
    split = grouped.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).filter("_a < _b").select("band")
    open_members = grouped.join(split, "band").checkpoint()
    more = confirmed(pairs_in_buckets(open_members.join(sized, "key"), percent))

    groups = connected(links.unionByName(more))
    of_first = firsts.join(groups, firsts["first"] == groups["node"], "left").select(*same_set, F.coalesce("component", "first").alias("_group"))
    found = all_docs.select("key", *same_set).join(of_first, same_set, "left")
    component = F.coalesce("_group", "key")
    return found.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("key")).alias("kept"))
