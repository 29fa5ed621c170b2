"""Labelled feature rows for the arrest models.

A model row is an incident record with a known arrest outcome, a district and an
occurrence text that parses. Its features, in vector order, are the district, the
offence-type index, the hour of day and the domestic-flag index. Indices rank values by
their number of training rows (most frequent first, ties by value), which is what
MLlib's StringIndexer does with ``frequencyDesc``; test rows of a type never seen in
training are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.timestamps import parse_us_timestamp
from blotter.operators.materialize import materialize

FEATURES = ["district", "crime_index", "hour", "domestic_index"]
# The columns of a model row that its features are made of.
INPUTS = ["district", "primary_type", "hour", "domestic_text"]
SPLIT_SEED = 42
# A row trains when the first four hex digits of md5('split:<seed>:<id>') are below this:
# 0xcccd / 0x10000 = 0.8 of the ids in expectation.
TRAIN_BELOW = "cccd"


def hash_split(id_col: str = "id", seed: int = SPLIT_SEED, train_below: str = TRAIN_BELOW) -> Column:
    """'train' or 'test' from a hash of the id: the same for a row whatever the
    partitioning, row order or engine, unlike randomSplit."""
    digest = F.md5(F.concat(F.lit(f"split:{seed}:"), F.col(id_col).cast("string")))
    return F.when(F.substring(digest, 1, 4) < train_below, "train").otherwise("test")


def model_rows(records: DataFrame, train_until: int | None = None) -> DataFrame:
    """Model rows with raw categorical inputs, hour, label and split. With
    ``train_until`` the incidents up to that year train, not those a hash picks, and the year is kept."""
    known = records.filter(F.col("arrest").isNotNull() & F.col("district").isNotNull())
    parsed = materialize(known, _time=parse_us_timestamp("date_text"))
    timed = parsed.withColumns({"_hour": F.hour("_time").cast("double"), "_year": F.year("_time")})
    by_year = F.when(F.col("_year") <= F.lit(train_until), "train").otherwise("test")
    rows = timed.filter(F.col("_hour").isNotNull()).select(
        "id",
        "updated_on",
        "primary_type",
        F.col("domestic").cast("string").alias("domestic_text"),
        F.col("district").cast("double").alias("district"),
        F.col("_hour").alias("hour"),
        F.col("arrest").cast("int").alias("label"),
        (hash_split() if train_until is None else by_year).alias("split"),
        *([] if train_until is None else [F.col("_year").alias("year")]),
    )
    return rows


def feature_pipeline() -> Pipeline:
    """Both indexers, fitted together in one pass over the training rows, then the
    assembler of the four features."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=["primary_type", "domestic_text"],
                outputCols=["crime_index", "domestic_index"],
                handleInvalid="skip",
                stringOrderType="frequencyDesc",
            ),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
        ]
    )


@dataclass
class Prepared:
    """The fitted feature pipeline and the featurised rows of both splits."""

    pipeline: PipelineModel
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    @property
    def type_labels(self) -> list[str]:
        return list(self.pipeline.stages[0].labelsArray[0])


def prepare(records: DataFrame) -> Prepared:
    """Fit the indexers on training rows and featurise every model row; rows whose type
    or flag value the training rows never had are skipped."""
    rows = model_rows(records)
    pipeline = feature_pipeline().fit(rows.filter(F.col("split") == "train"))
    return Prepared(pipeline, pipeline.transform(rows))


def flattened(features_rows: DataFrame) -> DataFrame:
    """The feature vector as four double columns in vector order."""
    arr = vector_to_array("features")
    return features_rows.select(
        "*", *[F.get(arr, i).alias(f"_v_{name}") for i, name in enumerate(FEATURES)]
    ).drop(*FEATURES).withColumnsRenamed({f"_v_{name}": name for name in FEATURES})


def counted(prepared: Prepared, rows: DataFrame, *more: str) -> DataFrame:
    """features, label, weight and the columns ``more``: each combination of them once, with its
    number of rows as weight. Sorted, so that equal tables give equal models."""
    keys = [*FEATURES, "label", *more]
    groups = rows.groupBy(*keys).agg(F.count("*").cast("double").alias("weight")).sortWithinPartitions(*keys)
    return prepared.pipeline.stages[-1].transform(groups).select("features", "label", *more, "weight")


def in_few_parts(rows: DataFrame, rows_a_part: int = 10_000) -> DataFrame:
    """Cached ``rows`` in no more partitions than their number is worth: growing trees moves
    the figures of every node once per partition, however few rows that has."""
    return rows.coalesce(max(1, -(-rows.count() // rows_a_part)))


def max_bins(prepared: Prepared) -> int:
    """Trees need at least as many bins as the largest categorical feature has values."""
    return max(32, len(prepared.type_labels))
