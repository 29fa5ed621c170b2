"""Quality rules against counts in plain Python and planted outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import quality_rules

DOCS = "doc_id long, text string, lang string, source string"


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a b", "a b a b", "x y z x y z", "a a a a", "\x0ba b\x0c#", "a b c\r\na b c\r\n\r\n a b c", "ab " * 60_000]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "é", "#", "\t"]) for _ in range(rng.randrange(60))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    for row in quality_rules.measure(docs, "text").collect():
        assert tuple(row[n] for n in names) == counts(texts[row["doc_id"]]), repr(texts[row["doc_id"]])


def test_outliers_of_a_source_are_rejected_and_others_stay(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(800)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    symbols = lambda n: " ".join(rng.choice(words) + "#|" for _ in range(n))
    odd = lambda n: " ".join(rng.choice(words) * 4 for _ in range(n))
    rows = [(i, prose(rng.randrange(60, 300)), "en", "big") for i in range(400)]
    rows += [(1000 + i, symbols(80) if i % 2 else odd(80), "en", "big") for i in range(90)]  # nearly a fifth
    rows += [(2000 + i, odd(80), "zz", "long words") for i in range(150)]  # usual there
    rows += [(3000 + i, prose(80), None, None if i % 2 else f"s{i}") for i in range(20)]
    rows += [(4000, None, "en", "big"), (4001, "", None, None), (4002, "a b c " * 50, "en", "big"), (None, prose(70), "en", "big"), *[rows[0]] * 2]
    docs = spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("x"))
    found = quality_rules.judge(docs).collect()
    assert len(found) == len(rows)
    verdicts = {r["doc_id"]: r["kept"] for r in found}
    assert {k for k, kept in verdicts.items() if not kept} == {*range(1000, 1090), 4000, 4001, 4002}
    assert sum(r["doc_id"] == 0 and r["kept"] for r in found) == 3
    assert all(r["base_failed"] == (r["distance"] is None) for r in found)
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_distance_equals_numpy(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 900, (300, 4))
    names = list(quality_rules.TOLERATED)
    rows = spark.createDataFrame([(1, "all", *map(int, v)) for v in values], "_group long, _start string, " + ", ".join(f"{n} long" for n in names))
    estimate = quality_rules.mean_and_covariance(rows).drop("_start")
    found = [r["distance"] for r in quality_rules.with_distance(rows, estimate, ["_group"]).collect()]
    x = values / 1000
    covariance = quality_rules.TAILS * np.cov(x.T, bias=True) + np.diag(np.square(list(quality_rules.TOLERATED.values())))
    centred = x - x.mean(0)
    assert np.allclose(sorted(found), sorted(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred)))
