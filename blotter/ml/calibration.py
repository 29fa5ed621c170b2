"""Probabilities that can be taken at their word.

The offence type, district, hour and domestic flag of an incident each speak for or against
an arrest, by the log-odds of arrests among training rows with that value. Logistic regression
weighs the four. It ranks incidents well but may be too sure or too unsure, so a part of the
training rows is kept from it: the share of arrests among those, by score and made to rise
with it (isotonic regression), replaces the score."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.ml.evaluation import class1_probability

FACTORS = ["primary_type", "district", "hour", "domestic_text"]
# One in so many training rows, by a hash of the id, calibrates.
CALIBRATING = 4
# A value's share counts as if so many more rows had the overall share.
PRIOR_ROWS = 10
# Scores are rounded to this many steps, so that few rows reach the isotonic fit.
STEPS = 1000
BANDS = 10


def _with_evidence(rows: DataFrame, fitting: DataFrame) -> DataFrame:
    """``rows`` with the log-odds of each of their values; those never seen say nothing new."""
    overall = fitting.agg(F.avg("label")).first()[0]

    def add(df: DataFrame, factor: str) -> DataFrame:
        share = (F.sum("label") + PRIOR_ROWS * overall) / (F.count("*") + PRIOR_ROWS)
        odds = fitting.groupBy(factor).agg(F.log(share / (1 - share)).alias(f"_{factor}"))
        return df.join(odds, factor, "left").fillna({f"_{factor}": 0.0})

    return reduce(add, FACTORS, rows)


def calibrated_probabilities(rows: DataFrame) -> DataFrame:
    """Label and probability of the test rows of ``rows`` (the factors, id, label and split).

    Test rows of offence types without a training row are left out. Without training rows of
    both outcomes there is nothing to learn, and the result is empty."""
    train = rows.filter("split = 'train'")
    calibrates = F.pmod(F.xxhash64("id"), F.lit(CALIBRATING)) == 0
    fitting = train.filter(~calibrates)
    nothing = rows.limit(0).select("label", F.lit(0.0).alias("probability"))
    if fitting.agg(F.countDistinct("label")).first()[0] < 2:
        return nothing
    known = rows.join(train.select("primary_type").distinct(), "primary_type", "left_semi")
    evidence = _with_evidence(known, fitting).persist()
    assembled = VectorAssembler(inputCols=[f"_{f}" for f in FACTORS], outputCol="features")
    model = Pipeline(stages=[assembled, LogisticRegression(maxIter=50)]).fit(evidence.filter((F.col("split") == "train") & ~calibrates))
    scored = model.transform(evidence).select("id", "split", "label", (F.round(class1_probability("probability") * STEPS) / STEPS).alias("score"))
    shares = scored.filter((F.col("split") == "train") & calibrates).groupBy("score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    if shares.isEmpty():
        return nothing
    rising = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="_share").fit(shares)
    evidence.unpersist()
    return rising.transform(scored.filter("split = 'test'").select("label", "score")).select("label", F.col("_share").alias("probability"))


def reliability(scored: DataFrame) -> DataFrame:
    """Per tenth of probability: rows, arrests, mean_probability and arrest_share."""
    band = F.least(F.floor(F.col("probability") * BANDS), F.lit(BANDS - 1)).cast("int")
    counted = scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("rows"), F.sum("label").cast("long").alias("arrests"), F.avg("probability").alias("mean_probability")
    )
    return counted.withColumn("arrest_share", F.col("arrests") / F.col("rows"))
