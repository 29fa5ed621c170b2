"""Language identification by the mixture of languages that explains a document.

A document's character n-grams are taken as drawn from a mixture of language models.
Expectation-maximisation estimates each language's share. The set of languages starts
with the single best one; another joins only if the gain in log-likelihood exceeds a
penalty that grows with the logarithm of the number of n-grams.

The log-likelihood is concave in the shares, so its slope at the current shares bounds
what any further languages could gain. Most documents are of one language, and the bound
settles them without a single iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import with_fields

UNDETERMINED = "und"
# N-grams are sequences of this many UTF-8 bytes, hashed into so many bins.
NGRAM = 4
BINS = 1 << 15
# Documents a language is learned from, at most; of each, every n-gram counts.
SAMPLE_PER_LANGUAGE = 1_000
# A further language must gain this times the logarithm of the number of n-grams.
PENALTY = 4.0
ITERATIONS = 60
# Bytes hashed at a time, so that a long text needs no more memory than a short one.
PIECE = 1 << 20

_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How often each bin occurs among the n-grams of the whole lower-cased text."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BINS, np.int64)
    for start in range(0, max(1, len(raw) - NGRAM + 1), PIECE):
        piece = raw[start : start + PIECE + NGRAM - 1].astype(np.uint32)
        code = np.zeros(max(0, len(piece) - NGRAM + 1), np.uint32)
        for i in range(NGRAM):
            code = code * np.uint32(0x01000193) + piece[i : len(piece) - NGRAM + 1 + i]
        code = code * np.uint32(0x9E3779B1) >> np.uint32(32 - BINS.bit_length() + 1)
        counts += np.bincount(code, minlength=BINS)
    return counts


@dataclass
class LanguageModel:
    """languages: their names; probability: by bin and language."""

    languages: list[str]
    probability: np.ndarray

    def mixture(self, text: str | None) -> tuple[list[tuple[str, float]], float]:
        """The languages of a text with their shares, largest first, and how much better
        than evenly spread n-grams the mixture explains it, per n-gram. Without a letter,
        or without a learned language, there are none."""
        if not self.languages or not text or not _LETTER.search(text):
            return [], 0.0
        counts = ngram_counts(text)
        bins = np.flatnonzero(counts)
        count, p = counts[bins].astype(float), self.probability[bins]
        total = count.sum()
        penalty = PENALTY * np.log(total + 1)
        chosen = [int(np.argmax(count @ np.log(p)))]
        shares = np.ones(1)
        fit = float(count @ np.log(p[:, chosen[0]]))
        while len(chosen) < len(self.languages):
            slope = (count / (p[:, chosen] @ shares)) @ p - total
            slope[chosen] = -np.inf
            best = int(np.argmax(slope))
            if slope[best] <= penalty:
                break
            wider = [*chosen, best]
            wider_shares = _shares(count, p[:, wider])
            wider_fit = float(count @ np.log(p[:, wider] @ wider_shares))
            if wider_fit - fit <= penalty:
                break
            chosen, shares, fit = wider, wider_shares, wider_fit
        order = sorted(range(len(chosen)), key=lambda i: (-shares[i], self.languages[chosen[i]]))
        return [(self.languages[chosen[i]], float(shares[i])) for i in order], fit / total + float(np.log(BINS))


def _shares(count: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The shares that expectation-maximisation finds."""
    shares = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(ITERATIONS):
        weighted = p * shares
        updated = (count / weighted.sum(1)) @ weighted / count.sum()
        done = np.abs(updated - shares).max() < 1e-4
        shares = updated
        if done:
            break
    return shares


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Language models from the texts of ``labelled``; rows without text or language are left out.

    Each language is learned from about SAMPLE_PER_LANGUAGE whole texts, those of lowest hash
    of key and text: copies of one text are drawn each for themselves. ``key`` may be
    missing. A language with a text is always learned. Without labelled rows the model
    knows no language."""
    drawn_by = [c for c in (text, key) if c.lower() in [name.lower() for name in labelled.columns]]
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(*drawn_by).alias("draw")).dropna(subset=["text", "lang"])
    # One hash bound per language, from its count: the sample needs neither a sort nor a shuffle of texts.
    sizes = {r["lang"]: (r["n"], r["least"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BINS, 0)))
    names = sorted(sizes)
    bound = lambda size, least: max(least, -(2**63) + min(2**64 - 1, 2**64 * SAMPLE_PER_LANGUAGE // size))
    bounds = F.create_map(*[part for n in names for part in (F.lit(n), F.lit(bound(*sizes[n])).cast("long"))])
    sample = rows.filter(F.col("draw") <= F.try_element_at(bounds, F.col("lang")))

    def count_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, content in zip(batch["lang"], batch["text"], strict=True):
                sums[language] = sums.get(language, 0) + ngram_counts(content)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "counts": [s.tolist() for s in sums.values()]})

    parts = sample.select("lang", "text").mapInPandas(count_part, "lang string, counts array<long>")
    spread = parts.select("lang", F.posexplode("counts").alias("bin", "n")).filter("n > 0")
    summed = spread.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()  # at most languages * BINS rows
    table = np.full((BINS, len(names)), 0.5)
    table[summed["bin"].to_numpy(int), [names.index(x) for x in summed["lang"]]] += summed["n"].to_numpy(float)
    return LanguageModel(names, table / table.sum(0))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the language of each whole text.

    lang_pred: the language with the largest share, "und" for a null text or one without a
    letter; score: its share, 0 for "und"; languages: all chosen ones with their shares,
    largest first; fit: how much better per n-gram the mixture explains the text than
    evenly spread n-grams do. Existing columns of these names are replaced."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages array<struct<lang: string, share: double>>, fit double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for content in texts:
                found, fit = known.value.mixture(content)
                first = found[0] if found else (UNDETERMINED, 0.0)
                rows.append((first[0], min(1.0, first[1]), [{"lang": n, "share": s} for n, s in found], fit))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "fit"])

    return with_fields(docs, languages(F.col(text)), "lang_pred", "score", "languages", "fit")


def is_held_out(doc_id: Column, fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
