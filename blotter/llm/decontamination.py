"""Finding test items in training documents with a BM25 index of the items.

Every document is cut into overlapping passages, and every passage is a query. An item's
score is the part of its own best score that a passage reaches. Postings are read from rare
to common terms: the most common ones are deferred, and for each block of items the largest
score that the deferred terms could add is known. Only items that this bound lets reach the
threshold are scored in full, as in block-max WAND; all passages of a document are done
together. For what is retrieved, the item's question and answer are looked for in the document.

The index is sent to the executors, so it is made of no more than ITEMS_PER_INDEX items;
more items mean more indexes over the same documents. Terms are weighted by their use in
all items, so the number of indexes doesn't change a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import with_fields
from blotter.llm.near_duplicates import mixed, word_hashes

# Words of a passage; each starts half a passage after the one before. Items are indexed in
# parts of half a passage, so that some passage holds each part whole.
PASSAGE = 128
THRESHOLD = 0.6
# Share of the question's and of the answer's word sequences that the document must hold.
OVERLAP = 0.5
SEQUENCE = 5
K1, B = 1.2, 0.75
BLOCK = 64
# What deferred terms may add to an item's score at most.
DEFERRED = 0.3
ITEMS_PER_INDEX = 20_000
# Punctuation and other ASCII signs separate words, so that an item is found whatever stands around it.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words_of(text: str | None) -> np.ndarray:
    return word_hashes(text, _BREAKS)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is both."""
    cut = max(text.rstrip(" .!?\n").rfind(end) for end in (". ", "? ", "! ", ".\n", "?\n", "!\n"))
    return (text[: cut + 1], text[cut + 2 :]) if cut > 0 else (text, text)


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each sequence of ``size`` words."""
    sums = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(sums) else 0):
        sums = mixed(sums * np.uint64(3) + words[i : len(words) - size + 1 + i])
    return sums


def overlap(part: np.ndarray, words: np.ndarray) -> float:
    """The share of a part's word sequences that ``words`` hold; a short part is one sequence."""
    size = min(SEQUENCE, len(part))
    return float(np.isin(sequences(part, size), sequences(words, size)).mean()) if size else 1.0


def parts_of(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The terms of each part of an item, with their counts."""
    return [np.unique(words[start : start + PASSAGE // 2], return_counts=True) for start in range(0, len(words), PASSAGE // 2)]


@dataclass
class TermUse:
    """How many parts of all items there are, their mean length, and how many use each of ``terms``."""

    parts: int
    length: float
    terms: np.ndarray
    used: np.ndarray


@dataclass
class ItemIndex:
    """Postings by term, rare terms first; deferred terms only count in full scores."""

    ids: list[int]
    owners: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    terms: np.ndarray
    first: np.ndarray
    posting_part: np.ndarray
    posting_score: np.ndarray
    bounds: np.ndarray
    scores: list[dict[int, float]]

    @classmethod
    def of(cls, items: list[tuple[int, str]], use: TermUse) -> ItemIndex:
        """The index of ``items``; ``use`` knows all their terms, in rising order."""
        ids, owners, both, bags = [], [], [], []
        for item, text in items:
            words = words_of(text)
            if len(words):
                question, answer = question_and_answer(text)
                parts = parts_of(words)
                owners.extend([len(ids)] * len(parts))
                bags.extend(parts)
                ids.append(item)
                both.append((words_of(question), words_of(answer)))
        terms, used = np.unique(np.concatenate([t for t, _ in bags]), return_counts=True) if bags else (np.zeros(0, np.uint64), np.zeros(0, int))
        everywhere = use.used[np.searchsorted(use.terms, terms)]
        idf = np.log1p((use.parts - everywhere + 0.5) / (everywhere + 0.5))
        scores = []
        for bag, count in bags:
            raw = idf[np.searchsorted(terms, bag)] * count * (K1 + 1) / (count + K1 * (1 - B + B * count.sum() / use.length))
            scores.append(dict(zip(np.searchsorted(terms, bag).tolist(), (raw / raw.sum()).tolist(), strict=True)))
        held: list[list[tuple[int, float]]] = [[] for _ in terms]
        for part, own in enumerate(scores):
            for term, score in own.items():
                held[term].append((part, score))
        # Defer common terms as long as no item could gain more than DEFERRED from them.
        added = np.zeros(len(bags))
        read = np.ones(len(terms), bool)
        for term in np.argsort(-used, kind="stable").tolist():
            more = np.zeros(len(bags))
            for part, score in held[term]:
                more[part] = score
            if used[term] == 1 or (added + more).max() > DEFERRED:
                break
            added += more
            read[term] = False
        blocks = np.maximum.reduceat(added, np.arange(0, len(added), BLOCK)) if len(added) else added
        kept = [held[t] if read[t] else [] for t in range(len(terms))]
        flat = [p for postings in kept for p in postings]
        return cls(
            ids, np.array(owners, int), both, terms, np.cumsum([0, *map(len, kept)]), np.array([p for p, _ in flat], int),
            np.array([s for _, s in flat]), np.repeat(blocks, BLOCK)[: len(added)], scores,
        )

    def retrieve(self, words: np.ndarray) -> dict[int, float]:
        """The items that some passage scores at or above THRESHOLD, with the highest score."""
        if not len(self.terms) or not len(words):
            return {}
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[term] == words)
        term = term[at]
        order = np.lexsort((at, term))
        before = np.full(len(at), -1)
        again = term[order[1:]] == term[order[:-1]]
        before[order[1:][again]] = at[order[:-1][again]]
        # A word lies in two passages; it counts where the passage doesn't hold it earlier.
        half = PASSAGE // 2
        passages, hits = [], []
        for passage in (at // half, at // half - 1):
            counts = (before < passage * half) & (passage >= 0)
            passages.append(passage[counts])
            hits.append(term[counts])
        passage, hit = np.concatenate(passages), np.concatenate(hits)
        sizes = self.first[hit + 1] - self.first[hit]
        posting = np.repeat(self.first[hit] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        part = self.posting_part[posting]
        place = np.repeat(passage, sizes) * len(self.owners) + part
        pair, inverse = np.unique(place, return_inverse=True)
        score = np.bincount(inverse, self.posting_score[posting], len(pair))
        found: dict[int, float] = {}
        for candidate in pair[score + self.bounds[pair % len(self.owners)] >= THRESHOLD].tolist():
            start, own = candidate // len(self.owners) * half, candidate % len(self.owners)
            there = set(term[(at >= start) & (at < start + PASSAGE)].tolist())
            full = sum(s for t, s in self.scores[own].items() if t in there)
            if full >= THRESHOLD:
                item = int(self.owners[own])
                found[item] = max(full, found.get(item, 0.0))
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """item, score, question and answer overlap of every item that the text holds."""
        words = words_of(text)
        out = []
        for item, score in sorted(self.retrieve(words).items()):
            question, answer = (overlap(part, words) for part in self.parts[item])
            if question >= OVERLAP and answer >= OVERLAP:
                out.append((self.ids[item], min(1.0, score), question, answer))
        return out


def indexes(items: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes of about ITEMS_PER_INDEX of ``items`` each; a text without words is no item."""

    @F.pandas_udf("array<struct<size: long, terms: array<long>>>")
    def parts(texts: pd.Series) -> pd.Series:
        cut = [[{"size": int(n.sum()), "terms": t.view(np.int64)} for t, n in parts_of(words_of(text))] for text in texts]
        return pd.Series(cut, dtype=object)

    rows = items.select(F.col(item).alias("item"), F.col(text).alias("text")).filter(F.trim("text") != "")
    count = -(-rows.count() // ITEMS_PER_INDEX)
    rows = rows.withColumn("index", F.pmod(F.xxhash64("item", "text"), F.lit(max(1, count))))
    bags = rows.select("index", F.explode(parts("text")).alias("part"))
    total, length = bags.agg(F.count("*"), F.avg("part.size")).first()
    held = bags.select("index", F.explode("part.terms").alias("term")).groupBy("term", "index").agg(F.count("*").alias("n"))
    used = held.withColumn("used", F.sum("n").over(Window.partitionBy("term")))  # a term has one row for each index
    for index in range(count if total else 0):
        own = used.filter(F.col("index") == index).select("term", "used").toPandas()
        terms = own["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        texts = rows.filter(F.col("index") == index).orderBy("item", "text").collect()
        yield ItemIndex.of([(r["item"], r["text"]) for r in texts], TermUse(total, length, terms[order], own["used"].to_numpy()[order]))


LEAKS = "array<struct<item_id: long, score: double, question: double, answer: double>>"


def leaks_by(index: Broadcast[ItemIndex]) -> Callable[[Column], Column]:
    """A column function: the items of one index that a text holds."""

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "score", "question", "answer")
        for texts in batches:
            yield pd.Series([[dict(zip(names, leak, strict=True)) for leak in index.value.leaks(t)] for t in texts], dtype=object)

    return leaks


def find_leaks(docs: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: item_id, score, question and answer (overlap) of every test
    item that the whole text holds.

    A null or empty text holds none, and without items no text does. An existing column
    ``leaks`` is replaced."""
    found = [F.array().cast(LEAKS)]
    for index in indexes(items, item):
        found.append(leaks_by(docs.sparkSession.sparkContext.broadcast(index))(F.col(text)))
    return with_fields(docs, F.struct(F.concat(*found).alias("leaks")), "leaks")
