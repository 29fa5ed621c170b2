"""Quality rules for documents, with DataFrame functions only.

Two fixed rules reject documents that are too short or mostly repeat themselves. The others
are compared with documents of their own language and source: how long words are, how many
symbols there are, and how many words and lines repeat. A minimum-covariance-determinant
estimate tells what is usual there, however odd a quarter of the documents may be, and
documents far from it in Mahalanobis distance are rejected.

The estimate is the centre and covariance of those three quarters of a group that lie
closest together. From two starts, the medians with their deviations and the plain
mean and covariance, each step keeps the documents nearest to the last estimate, which never
raises the determinant; the smaller determinant wins. Statistics are whole thousandths, so
that sums are exact and results don't depend on how rows are dealt.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.materialize import materialize
from blotter.session import use_shared_checkpoints

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
# Fixed rules: words at least, and percent of them at most that repeated windows hold.
LEAST_WORDS, MOST_REPEATED = 50, 50

# The compared statistics, each with a deviation that is never suspicious. It is added to
# their spread, which is nil where most documents have no symbol and repeat nothing.
TOLERATED = {"_length": 0.05, "_symbols": 0.05, "_repeats": 0.15, "_lines": 0.15}
UNIT = 1000
# Share of a group that the estimate is made of, and what makes up for the missing tails: the
# share over that of a chi-square variable with two more degrees of freedom below its bound.
MIDDLE, TAILS = 0.75, 1.49
# A chi-square variable with four degrees of freedom exceeds it once in a million times.
FARTHEST = 33.4
# Sources with fewer documents are judged with the other small ones of their language, and
# languages with fewer in those with all other such languages.
LEAST_DOCUMENTS = 100
STEPS = 20
# Estimates that are sent to every executor, of about 200 bytes each.
MOST_SENT = 50_000


def measure(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines and
    n_repeat_words. A null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    without = lambda chars: F.length(F.translate(whole, chars, ""))
    parts = materialize(
        docs, _words=F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")),
        _lines=F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
    )
    window = lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, WINDOW)])
    starts = F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))
    parts = materialize(parts, _windows=F.transform(F.slice("_words", F.lit(1), starts), window))
    # Equal windows side by side, with their places, only where there are any.
    ordered = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    parts = materialize(parts, _sorted=F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
    at = lambda i: F.when(i >= 0, F.get("_sorted", i))["w"]
    twice = F.filter("_sorted", lambda s, i: at(i - 1).eqNullSafe(s["w"]) | at(i + 1).eqNullSafe(s["w"]))
    nothing = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    # Each repeated window adds the words that the one before doesn't hold.
    words = F.aggregate(
        F.sort_array(F.transform(twice, lambda s: s["i"])), nothing,
        lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n")),
    )
    counted = {
        "n_words": F.size("_words"), "word_chars": without(SPACES), "n_symbols": F.length(whole) - without(SYMBOLS),
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(words["n"], F.lit(0)),
    }
    return parts.select("*", *[c.cast("long").alias(name) for name, c in counted.items()]).drop("_words", "_lines", "_windows", "_sorted")


def _thousandths(value: Column) -> Column:
    return F.round(value * UNIT).cast("long")


def with_statistics(measured: DataFrame) -> DataFrame:
    """The compared statistics, transformed so that their tails are short."""
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    values = (
        F.log(F.greatest(share("word_chars", "n_words"), F.lit(1))), F.log1p(share("n_symbols", "n_words")),
        F.sqrt(share("n_repeat_words", "n_words")), F.sqrt(share("n_dup_lines", "n_lines")),
    )
    return measured.withColumns({name: _thousandths(value) for name, value in zip(TOLERATED, values)})


def with_groups(rows: DataFrame) -> DataFrame:
    """``rows`` with the _group that each is judged in, from _lang and _source; null is a value."""
    keyed = rows.withColumns({f"{c}_key": F.xxhash64(F.col(c).isNull(), F.col(c)) for c in ("_lang", "_source")})
    sources = keyed.groupBy("_lang_key", "_source_key").agg(F.count("*").alias("_n"))
    small = sources.filter(F.col("_n") < LEAST_DOCUMENTS).groupBy("_lang_key").agg(F.sum("_n").alias("_others"))
    group = F.when(F.col("_n") >= LEAST_DOCUMENTS, F.xxhash64("_lang_key", "_source_key")).when(F.col("_others") >= LEAST_DOCUMENTS, F.col("_lang_key")).otherwise(0)
    groups = sources.join(small, "_lang_key", "left").select("_lang_key", "_source_key", group.alias("_group"))
    return keyed.join(groups, ["_lang_key", "_source_key"]).drop("_lang_key", "_source_key")


PAIRS = list(combinations_with_replacement(range(len(TOLERATED)), 2))


def _triangle(centre: list[Column], covariance: dict[tuple[int, int], Column]) -> dict[str, Column]:
    """An estimate as columns: the centre m, the triangle l of the covariance's Cholesky
    decomposition, written so that each entry uses earlier ones, and the determinant."""
    columns = {f"m{i}": m for i, m in enumerate(centre)}
    for j, i in PAIRS:  # j <= i: column by column
        rest = covariance[j, i]
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        columns[f"l{i}{j}"] = F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}")
    columns["det"] = sum((F.log(F.col(f"l{i}{i}")) for i in range(len(TOLERATED))), F.lit(0.0))
    return columns


def _with_estimate(df: DataFrame, centre: list[Column], covariance: dict[tuple[int, int], Column]) -> DataFrame:
    columns = _triangle(centre, covariance)
    for name, value in columns.items():
        df = df.withColumn(name, value)
    return df.select("_group", "_start", *columns)


def _spread(i: int, j: int, value: Column) -> Column:
    """An entry of the covariance, in units, with the tolerated deviation added."""
    return value / UNIT**2 + (list(TOLERATED.values())[i] ** 2 if i == j else 0.0)


def mean_and_covariance(rows: DataFrame) -> DataFrame:
    """The estimate of each _group and _start from all its ``rows``."""
    names = list(TOLERATED)
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(names)] + [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"s{i}{j}") for i, j in PAIRS]
    summed = rows.groupBy("_group", "_start").agg(F.count("*").cast("double").alias("n"), *sums)
    mean = lambda name: F.col(name).cast("double") / F.col("n")
    covariance = {(i, j): _spread(i, j, TAILS * (mean(f"s{i}{j}") - mean(f"s{i}") * mean(f"s{j}"))) for i, j in PAIRS}
    return _with_estimate(summed, [mean(f"s{i}") / UNIT for i in range(len(names))], covariance)


def medians_and_quartiles(rows: DataFrame) -> DataFrame:
    """The estimate of each _group and _start from medians and quartile ranges."""
    quarters = [F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}") for i, c in enumerate(TOLERATED)]
    ranked = rows.groupBy("_group", "_start").agg(*quarters)
    deviation = lambda i: (F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349
    covariance = {(i, j): _spread(i, j, deviation(i) * deviation(i) if i == j else F.lit(0.0)) for i, j in PAIRS}
    return _with_estimate(ranked, [F.get(f"q{i}", F.lit(1)) / UNIT for i in range(len(TOLERATED))], covariance)


def with_distance(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's estimate."""
    steps, far = [], F.lit(0.0)
    for i, name in enumerate(TOLERATED):
        rest = F.col(name) / UNIT - F.col(f"m{i}")
        for k, step in enumerate(steps):
            rest = rest - F.col(f"l{i}{k}") * step
        steps.append(rest / F.col(f"l{i}{i}"))
        far = far + steps[-1] * steps[-1]
    return rows.join(estimates, keys).withColumn("distance", far).select(*rows.columns, *[c for c in estimates.columns if c == "_start" and c not in keys], "distance")


def smallest_determinants(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each _group of ``rows``."""
    start = lambda name: rows.withColumn("_start", F.lit(name))
    now = medians_and_quartiles(start("medians")).unionByName(mean_and_covariance(start("means"))).checkpoint()
    # So few that documents needn't move to their group, which may hold a third of them all.
    sent = F.broadcast if now.count() <= MOST_SENT else lambda estimates: estimates
    before = None
    for _ in range(STEPS):
        # Whole numbers again, so that few distinct ones are counted for the bound.
        ranked = with_distance(rows, sent(now), ["_group"]).withColumn("_far", _thousandths(F.log1p("distance")))
        bounds = ranked.groupBy("_group", "_start").agg(F.percentile("_far", F.lit(MIDDLE)).alias("_bound"))
        now = mean_and_covariance(ranked.join(sent(bounds), ["_group", "_start"]).filter("_far <= _bound")).checkpoint()
        state = now.agg(F.count("*"), F.sum(_thousandths(F.col("det")))).first()
        if state == before:
            break
        before = state
    lightest = F.min_by(F.struct(*[c for c in now.columns if c not in ("_group", "_start")]), F.struct("det", "_start"))
    return sent(now.groupBy("_group").agg(lightest.alias("_e")).select("_group", "_e.*"))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row for each of ``docs``: the key, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words, base_failed (by the fixed rules), distance and kept.

    distance is the squared Mahalanobis distance from what is usual for the document's
    language and source, null where a fixed rule failed already. Null and empty texts fail,
    as they have too few words; a null language or source is one of its own. Repeated rows
    and keys are judged each, and other columns are ignored."""
    use_shared_checkpoints(docs.sparkSession)
    own = docs.select(F.col(key).alias("_key"), F.col(lang).alias("_lang"), F.col(source).alias("_source"), F.col(text).alias("_text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measure(own, "_text").drop("_text").withColumn("base_failed", failed).checkpoint()
    rows = with_groups(with_statistics(measured.filter("not base_failed"))).checkpoint()
    judged = with_distance(rows, smallest_determinants(rows), ["_group"])
    every = judged.unionByName(measured.filter("base_failed"), allowMissingColumns=True)
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    return every.select(F.col("_key").alias(key), *counts, "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= FARTHEST)).alias("kept"))
