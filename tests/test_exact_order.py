"""Running totals and what is built on them are exact, run after run; queries see changed tables."""

from __future__ import annotations

import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from blotter.ml.evaluation import roc_auc
from blotter.operators.ranking import positions_in_order
from blotter.plans import models, records


def test_auc_of_many_distinct_scores_equals_mllib(spark):
    rows = spark.range(300_000).select(
        (F.abs(F.xxhash64("id")) / F.lit(2.0**63)).alias("score"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)).alias("draw")
    )
    rows = rows.select("score", F.when((F.col("draw") == 0) | (F.col("score") > 0.8), 1).otherwise(0).alias("label"))
    exact = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rows.withColumn("label", F.col("label").cast("double")))
    for _ in range(2):
        assert abs(roc_auc(rows, "score").first()["auc"] - exact) < 1e-9


def test_positions_are_each_given_once_beside_other_columns(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.sha1(F.col("id").cast("string")).alias("more"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    positions_in_order(rows, [F.col("k")]).write.parquet(path)
    found = spark.read.parquet(path).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (200_000, 1, 200_000)


def test_model_queries_see_a_changed_table(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.read.parquet(f"{sf001}/crime_records.parquet")
    table.write.parquet(f"{root}/crime_records.parquet")
    before = models.train_test_split(spark, root).agg(F.sum("rows")).first()[0]
    table.limit(300).write.mode("overwrite").parquet(f"{root}/crime_records.parquet")
    assert models.train_test_split(spark, root).agg(F.sum("rows")).first()[0] <= 300 < before


def test_block_hotspots_and_publication_delays_by_hand(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [  # made up
        (1, "A", "01/01/2020 01:00:00 AM", "2020-01-03 00:00:00"),
        (1, "A", "01/01/2020 01:00:00 AM", "2020-05-03 00:00:00"),
        (2, "B", "01/01/2020 11:00:00 PM", "2020-01-03 10:00:00"),
        (3, "B", "01/01/2020 12:00:00 AM", "2020-01-06 00:00:00"),
        (4, "C", "01/01/2020 12:00:00 AM", "2022-01-01 00:00:00"),
        (5, "C", "02/30/2020 12:00:00 AM", "2022-01-01 00:00:00"),
    ]
    table = spark.createDataFrame(rows, "id long, block string, date_text string, t string")
    table.select("id", "block", "date_text", F.col("t").cast("timestamp_ntz").alias("updated_on")).write.parquet(f"{root}/crime_records.parquet")
    assert [tuple(r) for r in records.block_hotspots(spark, root).orderBy("rank").collect()] == [
        (1, "A", 2, 2 / 6, 1), (2, "B", 2, 2 / 6, 2), (3, "C", 2, 2 / 6, 2)
    ]
    assert {tuple(r) for r in records.publication_delay_profile(spark, root).collect()} == {
        (2, False, 2, 2 / 3), (5, False, 1, 1.0), (731, True, 1, 1.0), (None, None, 1, 1.0)
    }
