"""Arrest-prediction queries: feature rows, the type-rate baseline, the three
classifiers, their comparison, forest tuning and scoring with the saved model.

Every query fits what it needs from the table as it is; jobs with several models share one
set of featurised rows.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.ml.evaluation import class1_probability, confusion_cells, metrics_from_cells, roc_auc, roc_auc_binned
from blotter.ml.features import FEATURES, Prepared, feature_pipeline, flattened, model_rows
from blotter.ml.calibration import calibrated_probabilities, reliability
from blotter.ml.models import (
    MODEL_NAMES,
    Comparison,
    Fitted,
    compare_models,
    fit,
    full_pipeline,
    importances,
    score_rows,
    score_with_saved,
    tune_forest,
)
from blotter.plans.sqltext import parse_ts
from blotter.session import fresh_path
from blotter.sources.tables import RECORDS, read_table

log = logging.getLogger(__name__)


def prepared(spark: SparkSession, root: str, train_until: int | None = None) -> Prepared:
    """Feature pipeline fitted on the training rows of ``root``'s incident table, with the
    featurised model rows written once to the shared folder and read back: every use of
    them reads that table instead of re-parsing the incident records, and a lost executor
    re-reads files rather than replaying the lineage."""
    rows = model_rows(read_table(spark, root, RECORDS), train_until).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pipeline = feature_pipeline().fit(rows.filter(F.col("split") == "train"))
        path = fresh_path(spark, "model-rows")
        pipeline.transform(rows).write.mode("errorifexists").parquet(path)
    finally:
        rows.unpersist()
    return Prepared(pipeline, spark.read.parquet(path))


# --- feature rows -------------------------------------------------------------------------

_MODEL_ROWS = f"""
WITH parsed AS (SELECT *, {parse_ts('date_text')} AS ts FROM crime_records),
rows AS (
  SELECT id, updated_on, primary_type, CAST(domestic AS VARCHAR) AS domestic_text,
         CAST(district AS DOUBLE) AS district, CAST(hour(ts) AS DOUBLE) AS hour, CAST(arrest AS INTEGER) AS label,
         CASE WHEN substr(md5('split:42:' || CAST(id AS VARCHAR)), 1, 4) < 'cccd' THEN 'train' ELSE 'test' END AS split
  FROM parsed WHERE arrest IS NOT NULL AND district IS NOT NULL AND ts IS NOT NULL),
tidx AS (SELECT primary_type, count(*) AS n_train,
                row_number() OVER (ORDER BY count(*) DESC, primary_type) - 1 AS idx
         FROM rows WHERE split = 'train' GROUP BY primary_type),
didx AS (SELECT domestic_text, count(*) AS n_train,
                row_number() OVER (ORDER BY count(*) DESC, domestic_text) - 1 AS idx
         FROM rows WHERE split = 'train' GROUP BY domestic_text),
feat AS (SELECT r.*, CAST(t.idx AS DOUBLE) AS crime_index, CAST(d.idx AS DOUBLE) AS domestic_index
         FROM rows r JOIN tidx t USING (primary_type) JOIN didx d USING (domestic_text))"""

CATEGORY_INDICES_SQL = _MODEL_ROWS + """
SELECT 'primary_type' AS column_name, primary_type AS value, n_train, CAST(idx AS DOUBLE) AS idx FROM tidx
UNION ALL
SELECT 'domestic', domestic_text, n_train, CAST(idx AS DOUBLE) FROM didx
"""


def category_indices(spark: SparkSession, root: str) -> DataFrame:
    """Training-row count and index of every offence type and domestic value, as the
    fitted indexers assign them."""
    prep = prepared(spark, root)
    train = prep.rows.filter(F.col("split") == "train")
    parts = []
    for column, raw, idx in (("primary_type", "primary_type", "crime_index"), ("domestic", "domestic_text", "domestic_index")):
        parts.append(
            train.groupBy(raw, idx).agg(F.count(F.lit(1)).alias("n_train")).select(
                F.lit(column).alias("column_name"), F.col(raw).alias("value"), "n_train", F.col(idx).alias("idx")
            )
        )
    return parts[0].unionByName(parts[1])


ASSEMBLED_FEATURES_SQL = _MODEL_ROWS + """
SELECT id, updated_on, split, district, crime_index, hour, domestic_index, label FROM feat
"""


def assembled_features(spark: SparkSession, root: str) -> DataFrame:
    """Every kept model row with its split, the four features read back from the
    assembled vector, and its label."""
    flat = flattened(prepared(spark, root).rows)
    return flat.select("id", "updated_on", "split", *FEATURES, "label")


TRAIN_TEST_SPLIT_SQL = _MODEL_ROWS + """
SELECT split, count(*) AS rows, CAST(sum(label) AS BIGINT) AS positives FROM feat GROUP BY split
"""


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positive labels of the training and test splits."""
    rows = prepared(spark, root).rows
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("positives"))


FEATURE_VECTOR_PREVIEW_SQL = _MODEL_ROWS + """
SELECT id, updated_on, district, crime_index, hour, domestic_index, label FROM feat
WHERE split = 'train' ORDER BY id, updated_on LIMIT 5
"""


def feature_vector_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five training rows (by id, then publication time) with their vector positions:
    0 district, 1 offence-type index, 2 hour, 3 domestic index."""
    train = prepared(spark, root).train.orderBy("id", "updated_on").limit(5)
    return flattened(train).select("id", "updated_on", *FEATURES, "label")


# --- type-rate baseline ---------------------------------------------------------------------

_TYPE_RATE_SCORED = _MODEL_ROWS + """,
rate AS (SELECT primary_type, avg(label) AS score FROM feat WHERE split = 'train' GROUP BY primary_type),
scored AS (SELECT f.label, r.score FROM feat f JOIN rate r USING (primary_type) WHERE f.split = 'test')"""


def type_rate_scored(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored with the arrest share of their offence type among training rows."""
    prep = prepared(spark, root)
    rates = prep.train.groupBy("primary_type").agg(F.avg("label").alias("score"))
    return prep.test.join(rates, "primary_type").select("id", "updated_on", "label", "score")


TYPE_RATE_ROC_AUC_SQL = _TYPE_RATE_SCORED + """,
per AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY score),
run AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_neg FROM per)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (before_neg + neg * 0.5)) / (sum(pos) * sum(neg)) END AS auc
FROM run
"""


def type_rate_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of the type-rate baseline on test rows."""
    return roc_auc(type_rate_scored(spark, root), "score")


def type_rate_roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """The same area from scores grouped into 1000 bins, for very many distinct scores."""
    return roc_auc_binned(type_rate_scored(spark, root), "score", bins=1000)


TYPE_RATE_CONFUSION_MATRIX_SQL = _TYPE_RATE_SCORED + """
SELECT count_if(label = 0 AND score < 0.5) AS tn, count_if(label = 0 AND score >= 0.5) AS fp,
       count_if(label = 1 AND score < 0.5) AS fn, count_if(label = 1 AND score >= 0.5) AS tp
FROM scored
"""


def _type_rate_predicted(spark: SparkSession, root: str) -> DataFrame:
    return type_rate_scored(spark, root).withColumn("prediction", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def type_rate_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """tn, fp, fn, tp of the baseline that predicts an arrest when the share is >= 0.5."""
    return confusion_cells(_type_rate_predicted(spark, root))


TYPE_RATE_CLASSIFICATION_METRICS_SQL = _TYPE_RATE_SCORED + """,
c AS (SELECT CAST(count_if(label = 0 AND score < 0.5) AS DOUBLE) AS tn, CAST(count_if(label = 0 AND score >= 0.5) AS DOUBLE) AS fp,
             CAST(count_if(label = 1 AND score < 0.5) AS DOUBLE) AS fn, CAST(count_if(label = 1 AND score >= 0.5) AS DOUBLE) AS tp
      FROM scored),
m AS (SELECT *, tn + fp + fn + tp AS total,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
      FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM m)
SELECT CASE WHEN total > 0 THEN (tp + tn) / total ELSE 0 END AS accuracy, p1 AS precision, r1 AS recall, f1_1 AS f1,
       CASE WHEN total > 0 THEN ((tn + fp) * p0 + (tp + fn) * p1) / total ELSE 0 END AS weighted_precision,
       CASE WHEN total > 0 THEN ((tn + fp) * r0 + (tp + fn) * r1) / total ELSE 0 END AS weighted_recall,
       CASE WHEN total > 0 THEN ((tn + fp) * f1_0 + (tp + fn) * f1_1) / total ELSE 0 END AS weighted_f1
FROM f
"""


def type_rate_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, class-1 precision, recall and F1, and their class-weighted forms, of the
    type-rate baseline on test rows."""
    return metrics_from_cells(type_rate_confusion_matrix(spark, root)).select(
        "accuracy", "precision", "recall", "f1", "weighted_precision", "weighted_recall", "weighted_f1"
    )


# --- classifiers ------------------------------------------------------------------------

def _fit_and_score(spark: SparkSession, root: str, name: str) -> DataFrame:
    prep = prepared(spark, root)
    return score_rows(full_pipeline(prep, fit(prep, name).model), prep.test)


def fit_logistic_arrest(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression (100 iterations, regularisation 0.01): scored test rows."""
    return _fit_and_score(spark, root, "logistic_regression")


def fit_random_forest_arrest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (100 trees, depth 5): scored test rows."""
    return _fit_and_score(spark, root, "random_forest")


def fit_boosted_trees_arrest(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (50 iterations, depth 5): scored test rows."""
    return _fit_and_score(spark, root, "boosted_trees")


def forest_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """The random forest's feature importances, named and ranked."""
    return importances(spark, fit(prepared(spark, root), "random_forest").model)


def comparison(spark: SparkSession, prep: Prepared) -> Comparison:
    """Compare the three classifiers; the best model by test AUC is saved below the shared folder."""
    path = fresh_path(spark, "best-arrest-model")
    compared = compare_models(spark, prep, path)
    log.info("best arrest model by test AUC: %s, saved to %s", compared.best, path)
    return compared


def arrest_model_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the three classifiers and compare them on held-out rows in one table: AUC,
    accuracy, class-1 precision, recall and F1, confusion cells and training time. The
    forest's importances are ranked and the best model by test AUC is saved."""
    return comparison(spark, prepared(spark, root)).table


def saved_model_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Reload the model the comparison saved and score every model row of a known type,
    training and test alike."""
    prep = prepared(spark, root)
    saved = comparison(spark, prep).best_path
    raw_inputs = ["id", "updated_on", "primary_type", "domestic_text", "district", "hour", "label", "split"]
    return score_with_saved(spark, saved, prep.rows.select(*raw_inputs))


def forest_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold cross-validated search over 50/100/200 trees and depth 3/5/10 by AUC;
    the best setting is refit on all training rows, saved, and its test AUC reported."""
    path = fresh_path(spark, "tuned-forest")
    table = tune_forest(spark, prepared(spark, root), path)
    log.info("tuned forest with its feature stages saved to %s", path)
    return table


LAST_TRAINING_YEAR = 2020


def model_drift(spark: SparkSession, root: str) -> DataFrame:
    """How well a forest fitted on incidents up to 2020 predicts those of each later year.

    The AUC of a year comes from its rows counted per predicted probability; there are no
    more of these than combinations of feature values."""
    data = prepared(spark, root, LAST_TRAINING_YEAR)
    model = fit(data, "random_forest").model
    scored = model.transform(data.test).select("year", "label", class1_probability("probability").alias("p"))
    per_score = scored.groupBy("year", "p").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    lower = Window.partitionBy("year").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("pos") * (F.coalesce(F.sum("neg").over(lower), F.lit(0)) + F.col("neg") * 0.5)
    per_year = per_score.withColumn("_wins", wins).groupBy("year").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"), F.sum("pos").alias("positives"), F.sum("neg").alias("_neg"),
        F.sum(F.col("p") * (F.col("pos") + F.col("neg"))).alias("_sum"), F.sum("_wins").alias("_wins"),
    )
    return per_year.select(
        "year", "rows", "positives", (F.col("positives") / F.col("rows")).alias("arrest_share"), (F.col("_sum") / F.col("rows")).alias("mean_probability"),
        F.try_divide("_wins", F.col("positives").cast("double") * F.col("_neg")).alias("auc"),
    )


def arrest_probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often an arrest followed in each band of predicted chances, on held-out incidents."""
    return reliability(calibrated_probabilities(model_rows(read_table(spark, root, RECORDS))))
