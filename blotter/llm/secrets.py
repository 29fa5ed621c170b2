"""Finding secrets in texts: fixed patterns, and strings that look random.

Three patterns find assigned passwords and keys, cloud access keys and long hexadecimal
strings. What they leave is searched for other random strings: every long run of token
characters is scored by two character Markov models, one of random strings and one of
ordinary identifiers, and reported where the log-likelihood ratio outweighs the prior odds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED, ACCESS_KEY = 6, 20  # least characters
# Runs of token characters at least so long are scored.
CANDIDATE = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % CANDIDATE)
# A run is reported if it is so much likelier random than ordinary (natural logarithm).
PRIOR_ODDS = 14.0
# Distinct words of the corpus that the labelled samples are made from, at most.
SAMPLED_WORDS = 4_000

_TOKEN_BYTES = bytes(1 if re.match(rb"[A-Za-z0-9+/_=-]", bytes([b])) else 0 for b in range(256))
_HEX_BYTES = bytes(1 if re.match(rb"[0-9a-f]", bytes([b])) else 0 for b in range(256))


def labelled_samples(docs: DataFrame, text: str = "text", words: int = SAMPLED_WORDS) -> DataFrame:
    """value, is_random: identifiers as programs write them, made from words of the corpus,
    and random strings, made from digests of the same words.

    At most ``words`` words, those of lowest hash in a sample of the documents. Hashes choose
    the documents, so that their texts stay where they are."""
    token = F.explode(F.regexp_extract_all(F.col(text), F.lit("[A-Za-z]{3,}"), F.lit(0)))
    hashed = docs.select(text).filter(F.col(text).isNotNull()).withColumn("_h", F.xxhash64(text))
    last = hashed.select("_h").distinct().orderBy("_h").limit(words // 10).agg(F.max("_h")).first()[0]
    some = hashed.filter(F.col("_h") <= F.lit(last)).select(token.alias("w"))
    chosen = some.distinct().orderBy(F.xxhash64("w"), "w").limit(words)
    low = F.lower("w")
    keys = [F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat("w", F.lit(salt)), 512))), "=", "") for salt in "abcd"]
    other = F.reverse(F.split(F.lower("w"), "(?<=[aeiou])"))
    ordinary = [
        low, F.upper("w"), F.initcap("w"), F.concat_ws("_", low, F.element_at(other, 1), low),
        F.concat(low, F.initcap(F.element_at(other, 1)), F.initcap("w")), F.concat_ws("-", low, F.array_join(other, "-")),
        F.concat(low, F.lit("_"), F.length("w").cast("string")), F.concat_ws("/", low, F.element_at(other, -1), low),
    ]
    random = [F.sha1("w"), *keys]
    pairs = [F.struct(c.alias("value"), F.lit(flag).alias("is_random")) for cs, flag in ((ordinary, False), (random, True)) for c in cs]
    return chosen.select(F.inline(F.array(*pairs)))


def learn(labelled: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each character after each other one (codes 0 to 127).

    Counts are taken by Spark; at most 2 * 128 * 128 sums reach the driver. Characters
    beyond ASCII are left out. Without samples every ratio is 0."""
    chars = F.filter(F.split(F.concat(F.lit(" "), "value", F.lit(" ")), ""), lambda c: c != "")
    steps = F.arrays_zip(F.slice(chars, F.lit(1), F.size(chars) - 1).alias("a"), F.slice(chars, F.lit(2), F.size(chars)).alias("b"))
    pairs = labelled.dropna().select("is_random", F.inline(steps).alias("a", "b"))
    summed = pairs.groupBy("is_random", F.ascii("a").alias("a"), F.ascii("b").alias("b")).count().filter("a < 128 and b < 128")
    counts = np.full((2, 128, 128), 0.1)
    for row in summed.collect():
        counts[int(row["is_random"]), row["a"], row["b"]] += row["count"]
    logs = np.log(counts / counts.sum(2, keepdims=True))
    return logs[1] - logs[0]


def spans_of(text: str | None, ratios: np.ndarray) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then in the order of KINDS; code
    points, the end exclusive."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    found: list[tuple[int, str, int]] = []
    lower = raw.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    if b"AKIA" in raw:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= ACCESS_KEY]
    if b"\1" * 24 in raw.translate(_HEX_BYTES):
        found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    if b"\1" * CANDIDATE in raw.translate(_TOKEN_BYTES):
        known = list(found)
        for m in _CANDIDATE.finditer(text):
            codes = np.frombuffer(f" {m[0]} ".encode(), np.uint8)
            if (
                not m[0].isdigit()
                and ratios[codes[:-1], codes[1:]].sum() > PRIOR_ODDS
                and not any(start < m.end() and m.start() < end for start, _, end in known)
            ):
                found.append((m.start(), "random", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of kind, start and end for each whole text.

    Kinds: assign, access and hex by pattern, leftmost and without overlap within a kind;
    random by the Markov models, only where no pattern matched. A null or empty text has
    none. An existing column ``secrets`` is replaced."""
    known = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, k, b in spans_of(t, known.value)] for t in texts], dtype=object)

    return docs.withColumn("secrets", spans(F.col(text)))
