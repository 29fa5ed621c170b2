"""Byte-level BPE encoding and decoding with the rank file of a public tokenizer.

All new pre-tokens of a batch are merged together. They lie one after another in a linked
list of tokens that no merge crosses. Every adjacent pair that the vocabulary can merge
waits in the bucket of its rank; a hierarchical bitmap over the ranks finds the lowest
waiting rank with one find-first-set per level. The positions of a bucket are merged left
to right in one step; entries whose pair has changed since are skipped. The work per
byte doesn't depend on how long a pre-token is, so a megabyte without a space costs the
same as a megabyte of short words.

Merging a whole bucket at once is exact for every vocabulary in which each token is the
encoding of its own bytes, as it is in trained vocabularies: then a merge never makes a
pair of a lower rank.
"""

from __future__ import annotations

import array
import base64
import collections
import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import with_fields

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pre-tokens whose ids a Python worker remembers.
REMEMBERED_WORDS = 250_000
# Characters of text whose new pre-tokens are merged together.
MERGED_CHARACTERS = 8_000_000
# Bytes of new pre-tokens that are merged together, unless one alone is longer.
MERGED_BYTES = 400_000


class RankQueue:
    """Positions in buckets by merge rank, the lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or len(self.levels[-1]) > 1:
            ranks = -(-ranks // 64)
            self.levels.append([0] * ranks)

    def push(self, rank: int, positions: list[int]) -> None:
        waiting = self.buckets.get(rank)
        if waiting is not None:
            waiting.extend(positions)
            return
        self.buckets[rank] = positions
        for level in self.levels:
            rank, bit = rank >> 6, rank & 63
            before = level[rank]
            level[rank] = before | 1 << bit
            if before:
                break

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Each position into its rank's bucket; a rank of -1 is none."""
        held = ranks >= 0
        ranks = ranks[held]
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[held][order].tolist()
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[: len(ranks)])
        stops = [*starts[1:].tolist(), len(positions)]
        for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), stops, strict=False):
            self.push(rank, positions[a:b])

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest waiting rank with its positions; None once nothing waits."""
        if not self.buckets:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = at >> 6, at & 63
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        return rank, self.buckets.pop(rank)


class Encoder:
    """Texts to packed token ids (little-endian unsigned 32-bit integers) and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.find = regex.compile(pattern).findall
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.size = max(ranks.values()) + 1
        self.pieces = [b""] * self.size
        self.byte_ids = np.full(256, self.size, np.int64)
        pairs = {}
        for token, rank in ranks.items():
            self.pieces[rank] = token
            if len(token) == 1:
                self.byte_ids[token[0]] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.size + 1) + right] = rank
        self.keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*(pairs[k] for k in sorted(pairs)), -1])
        self.places = collections.defaultdict(itertools.count().__next__)
        self.ids: list[bytes] = []

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1."""
        key = left * (self.size + 1) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each non-empty pre-token."""
        text = np.frombuffer(b"".join(words), np.uint8)
        n, ends = len(text), np.cumsum([len(w) for w in words])
        token = np.append(self.byte_ids[text], self.size)  # position n stands for "no neighbour"
        following, preceding = np.arange(1, n + 2), np.arange(-1, n)
        following[ends - 1], preceding[ends - 1 - np.diff(ends, prepend=0) + 1] = n, n
        rank_at = np.append(self._ranks_of(token[:n], token[following[:n]]), -1)
        alive = np.ones(n, bool)

        queue = RankQueue(self.size)
        queue.push_all(rank_at[:n], np.arange(n))

        while (lowest := queue.pop()) is not None:
            rank, positions = lowest
            at = np.array(positions)
            at = np.sort(at[rank_at[at] == rank])
            if not len(at):
                continue
            chained = np.append(False, at[1:] == following[at[:-1]])
            if chained.any():  # "aaa" holds "aa" twice, but only the first can merge
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            right = following[at]
            after = following[right]
            token[at], alive[right], rank_at[right] = rank, False, -1
            following[at], preceding[after] = after, at
            changed = np.sort(np.concatenate((preceding[at], at)))
            changed = changed[np.append(changed[1:] != changed[:-1], True) & (changed < n)]
            fresh = self._ranks_of(token[changed], token[following[changed]])
            rank_at[changed] = fresh
            queue.push_all(fresh, changed)

        packed = token[:n][alive].astype("<u4").tobytes()
        stops = (4 * np.cumsum(alive)[ends - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of these new pre-tokens, in this order."""
        first = len(self.ids)
        waiting, size = [], 0
        for place, word in enumerate(words, first):
            raw = word.encode("utf-8", "surrogatepass")
            self.ids.append(self.packed.get(raw, b""))
            if not self.ids[-1]:
                waiting.append((place, raw))
                size += len(raw)
            if size >= MERGED_BYTES:
                self._merge_waiting(waiting)
                waiting, size = [], 0
        self._merge_waiting(waiting)

    def _merge_waiting(self, waiting: list[tuple[int, bytes]]) -> None:
        if waiting:
            for (place, _), packed in zip(waiting, self.merge([raw for _, raw in waiting]), strict=True):
                self.ids[place] = packed

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        start = size = 0
        for stop, text in enumerate(texts, 1):
            size += len(text)
            if size >= MERGED_CHARACTERS or stop == len(texts):
                yield from self._encode_together(texts[start:stop])
                start, size = stop, 0

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
            self.places = collections.defaultdict(itertools.count().__next__)
        place = self.places.__getitem__  # gives a new pre-token the next free place
        found = [array.array("I", map(place, self.find(text))) for text in texts]
        self._learn(list(itertools.islice(self.places, len(self.ids), None)))
        ids = self.ids.__getitem__
        return [b"".join(map(ids, places)) for places in found]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: per line a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@functools.lru_cache(maxsize=1)
def encoder(content: bytes, pattern: str = SPLIT_PATTERN) -> Encoder:
    """The encoder of a rank file's content, made once per Python process."""
    return Encoder(read_ranks(content), pattern)


def _ranks(df: DataFrame, ranks_path: str) -> Broadcast[bytes]:
    """The content of the rank file, which Spark's driver opens, for all executors."""
    with open(ranks_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, the packed ids of each whole text by a .tiktoken file.

    Strings of special tokens are ordinary text. A null or empty text has no ids. An
    existing column ``token_ids`` is replaced."""
    ranks = _ranks(docs, ranks_path)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(ranks.value, pattern)
        for texts in batches:
            yield pd.Series(own.encode_batch([t or "" for t in texts]), dtype=object)

    return docs.withColumn("token_ids", ids(F.col(text)))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 bytes that the packed ids stand for.

    No ids, or null, give no bytes. An existing column ``decoded`` is replaced."""
    ranks = _ranks(encoded, ranks_path)

    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(ranks.value)
        for packed in batches:
            yield pd.Series([own.decode(p or b"") for p in packed], dtype=object)

    return encoded.withColumn("decoded", content(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` as by encode and decode, in one pass of one Python worker."""
    ranks = _ranks(docs, ranks_path)

    @F.pandas_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(ranks.value, pattern)
        for texts in batches:
            ids = list(own.encode_batch([t or "" for t in texts]))
            yield pd.DataFrame({"token_ids": ids, "decoded": [own.decode(i) for i in ids]}, dtype=object)

    return with_fields(docs, both(F.col(text)), "token_ids", "decoded")
