"""Arrest models on the sf0.01 incident table: laws of the comparison table, the planted
signal, our metrics against MLlib's evaluators, and reload fidelity."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from blotter.ml.calibration import calibrated_probabilities
from blotter.ml.evaluation import confusion_cells, roc_auc
from blotter.ml.features import Prepared, counted, model_rows
from blotter.ml.models import fit, full_pipeline, score, score_rows, test_metrics as held_out_metrics, tune_forest
from blotter.sources.tables import read_table
from blotter.plans import models


@pytest.fixture(scope="module")
def comparison(spark, sf001):
    return {r.model: r for r in models.arrest_model_comparison_job(spark, sf001).collect()}


def test_confusion_cells_cover_the_test_rows(spark, sf001, comparison):
    split = {r.split: r for r in models.train_test_split(spark, sf001).collect()}
    positives, rows = split["test"].positives, split["test"].rows
    for r in comparison.values():
        assert r.tn + r.fp == rows - positives
        assert r.fn + r.tp == positives
        assert r.train_seconds > 0


def test_trees_find_the_signal(spark, sf001, comparison):
    baseline = models.type_rate_roc_auc(spark, sf001).first().auc
    for name in ("random_forest", "boosted_trees"):
        assert comparison[name].auc >= baseline - 0.08
        assert comparison[name].auc > 0.7


def test_offence_type_is_the_most_important_feature(spark, sf001):
    ranked = {r.feature: r for r in models.forest_feature_importances(spark, sf001).collect()}
    assert ranked["crime_index"].rank == 1
    assert abs(sum(r.importance for r in ranked.values()) - 1.0) < 1e-9


def test_exact_auc_agrees_with_mllib(spark, sf001):
    scored = models.fit_random_forest_arrest(spark, sf001)
    ours = models.roc_auc(scored, "probability").first().auc
    theirs = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", numBins=0
    ).evaluate(scored.select(F.col("probability"), F.col("label").cast("double").alias("label")))
    assert abs(ours - theirs) < 1e-9


def test_weighted_metrics_agree_with_mllib(spark, sf001):
    scored = models._type_rate_predicted(spark, sf001).select(
        F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")
    )
    ours = models.type_rate_classification_metrics(spark, sf001).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert abs(ours.accuracy - ev.evaluate(scored, {ev.metricName: "accuracy"})) < 1e-9
    assert abs(ours.weighted_f1 - ev.evaluate(scored, {ev.metricName: "f1"})) < 1e-9
    assert abs(ours.weighted_precision - ev.evaluate(scored, {ev.metricName: "weightedPrecision"})) < 1e-9
    assert abs(ours.recall - ev.evaluate(scored, {ev.metricName: "recallByLabel", ev.metricLabel: 1.0})) < 1e-9


def test_reloaded_model_scores_identically(spark, sf001):
    prep = models.prepared(spark, sf001)
    forest = models.fit(prep, "random_forest").model
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    full_pipeline(prep, forest).save(path)
    raw = model_rows(read_table(spark, sf001, "crime_records"))
    before = score(full_pipeline(prep, forest), raw)
    after = score(PipelineModel.load(path), raw)
    assert before.exceptAll(after).count() == 0
    assert after.count() == before.count() > 0


def test_rows_with_equal_features_are_scored_once(spark, sf001):
    prep = models.prepared(spark, sf001)
    pipeline = full_pipeline(prep, fit(prep, "random_forest").model)
    # Made-up rows: a repeated one, one of a type never seen and one without a type.
    rows = "id long, updated_on timestamp, primary_type string, domestic_text string, district double, hour double, label int"
    odd = [(1, None, "THEFT", "false", 1.0, 2.0, 0)] * 2 + [(2, None, "NEVER SEEN", "false", 1.0, 2.0, 0), (3, None, None, "false", 1.0, 2.0, 1)]
    raw = prep.test.select(*[c.split()[0] for c in rows.split(", ")]).union(spark.createDataFrame(odd, rows))
    seen = []

    class Counting:
        def transform(self, given):
            seen.append(given.count())
            return pipeline.transform(given)

    found, single = score_rows(Counting(), raw), score(pipeline, raw)
    assert found.exceptAll(single).count() == single.exceptAll(found).count() == 0
    assert found.count() == prep.test.count() + 2 > sum(seen)


def test_saved_model_scores_every_known_row(spark, sf001):
    scored = models.saved_model_scoring_job(spark, sf001)
    rows = models.prepared(spark, sf001).rows.count()
    assert scored.count() == rows
    assert scored.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_a_longer_table_weighs_more_but_trains_on_no_more_rows(spark, sf001):
    once = models.prepared(spark, sf001)
    thrice = Prepared(once.pipeline, once.rows.union(once.rows).union(once.rows))
    totals = lambda prep: counted(prep, prep.train).agg(F.count("*"), F.sum("weight")).first()
    combinations, rows = totals(once)
    assert rows == once.train.count() > combinations == once.train.select("features", "label").distinct().count()
    assert totals(thrice) == (combinations, 3 * rows)


def test_metrics_of_counted_rows_are_those_of_single_rows(spark, sf001):
    prep = models.prepared(spark, sf001)
    fitted = fit(prep, "logistic_regression")
    found, single = held_out_metrics(fitted, prep).first(), score(fitted.model, prep.test)
    assert [found[c] for c in ("tn", "fp", "fn", "tp")] == list(confusion_cells(single).first())
    assert abs(found.auc - roc_auc(single, "probability").first().auc) < 1e-12


def test_tuning_reports_one_best_setting(spark, sf001):
    prep = models.prepared(spark, sf001)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tuned"
    grid = {"num_trees": (10, 20), "max_depth": (3,)}
    rows = tune_forest(spark, prep, path, grid=grid).collect()
    assert len(rows) == 2
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].test_auc is not None
    assert best[0].mean_cv_auc == max(r.mean_cv_auc for r in rows)
    assert all(r.test_auc is None for r in rows if not r.is_best)


def test_probabilities_can_be_taken_at_their_word(spark, data_root_large):
    bands = models.arrest_probability_calibration(spark, data_root_large).collect()
    rows, arrests = sum(b.rows for b in bands), sum(b.arrests for b in bands)
    by_type = models._type_rate_predicted(spark, data_root_large)
    plain = by_type.groupBy(F.least(F.floor(F.col("score") * 10), F.lit(9))).agg(F.count("*").alias("rows"), F.avg("label").alias("arrest_share")).collect()
    told_apart = lambda found: sum(b.rows * (b.arrest_share - arrests / rows) ** 2 for b in found)
    assert rows == sum(b.rows for b in plain) >= 10_000
    assert all(abs(b.mean_probability - b.arrest_share) <= 0.05 for b in bands if b.rows >= 1000)
    assert told_apart(bands) >= 0.9 * told_apart(plain)


def test_nothing_to_calibrate_without_both_outcomes(spark):
    # Made-up incidents without an arrest.
    rows = [(i, "T", "false", 1.0, 2.0, 0, "train" if i % 2 else "test") for i in range(20)]
    table = spark.createDataFrame(rows, "id long, primary_type string, domestic_text string, district double, hour double, label int, split string")
    assert calibrated_probabilities(table).count() == 0
    assert calibrated_probabilities(table.limit(0)).count() == 0
