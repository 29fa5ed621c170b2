"""The three arrest classifiers, their comparison, tuning and saved-model scoring.

The features have few different values together (districts, offence types, hours and the
domestic flag), so trees grow on each combination once, weighted by its number of rows: a
longer table makes the weights larger, not the fit longer. Logistic regression reads single
rows, as its regularisation depends on how they are weighted. Training rows are cached while a
model fits and released afterwards; iterative learners checkpoint to the session's shared
folder so that a lost executor does not replay their whole lineage.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.ml.evaluation import class1_probability, confusion_cells, metrics_from_cells, roc_auc
from blotter.ml.features import FEATURES, INPUTS, Prepared, counted, in_few_parts, max_bins
from blotter.session import kept

SEED = 42
MODEL_NAMES = ("logistic_regression", "random_forest", "boosted_trees")


def logistic(prepared: Prepared) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)


def forest(prepared: Prepared, num_trees: int = 100, max_depth: int = 5) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins(prepared),
        seed=SEED,
        checkpointInterval=10,
    )


def boosted(prepared: Prepared, max_iter: int = 50, max_depth: int = 5) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=max_iter,
        maxDepth=max_depth,
        maxBins=max_bins(prepared),
        seed=SEED,
        checkpointInterval=10,
    )


ESTIMATORS = {"logistic_regression": logistic, "random_forest": forest, "boosted_trees": boosted}


@dataclass
class Fitted:
    name: str
    model: object
    train_seconds: float


def fit(prepared: Prepared, name: str) -> Fitted:
    """Fit one named classifier on the training rows, timing the fit."""
    single = name == "logistic_regression"
    train = (prepared.train.select("features", "label") if single else counted(prepared, prepared.train)).cache()
    try:
        rows = train if single else in_few_parts(train)
        started = time.perf_counter()
        model = ESTIMATORS[name](prepared).fit(rows)
        return Fitted(name, model, time.perf_counter() - started)
    finally:
        train.unpersist()


def _prediction(probability: Column) -> Column:
    return F.when(probability > 0.5, 1.0).otherwise(0.0).alias("prediction")


def score(model, rows: DataFrame, keep: tuple[str, ...] = ("id", "updated_on")) -> DataFrame:
    """The columns ``keep``, label, class-1 probability and the prediction (1.0 above 0.5)."""
    scored = model.transform(rows)
    p = class1_probability("probability")
    return scored.select(
        *keep,
        "label",
        p.alias("probability"),
        _prediction(p),
    )


def score_rows(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    """``score`` of single rows by a model with its feature stages. Many rows share their
    features, so each combination of ``INPUTS`` is scored once and joined to its rows; those that
    the feature stages skip are left out."""
    scored = pipeline.transform(rows.select(*INPUTS).distinct()).select(*INPUTS, class1_probability("probability").alias("probability"))
    found = rows.select("id", "updated_on", "label", *INPUTS).join(kept(scored, "scores"), INPUTS)
    return found.select("id", "updated_on", "label", "probability", _prediction(F.col("probability")))


def test_metrics(fitted: Fitted, prepared: Prepared) -> DataFrame:
    """One row of held-out metrics for a fitted model."""
    scored = score(fitted.model, counted(prepared, prepared.test), keep=("weight",))
    cells = metrics_from_cells(confusion_cells(scored, weight="weight"))
    auc = roc_auc(scored, "probability", weight="weight")
    return cells.join(auc.select("auc"), how="left").select(
        F.lit(fitted.name).alias("model"),
        "auc",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "tn",
        "fp",
        "fn",
        "tp",
        F.lit(float(fitted.train_seconds)).alias("train_seconds"),
    )


def importances(spark: SparkSession, forest_model) -> DataFrame:
    """Named and ranked feature importances of a fitted forest (four values of model
    metadata, non-negative and summing to 1)."""
    values = forest_model.featureImportances.toArray().tolist()
    ranked = sorted(zip(FEATURES, values), key=lambda fv: (-fv[1], FEATURES.index(fv[0])))
    rows = [(name, float(v), i + 1) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def full_pipeline(prepared: Prepared, model) -> PipelineModel:
    """Feature stages and classifier as one model that scores raw model rows."""
    return PipelineModel(stages=[*prepared.pipeline.stages, model])


@dataclass
class Comparison:
    table: DataFrame
    fitted: dict[str, Fitted]
    best: str
    best_path: str
    importances: DataFrame
    aucs: dict[str, float] = field(default_factory=dict)


def compare_models(
    spark: SparkSession, prepared: Prepared, save_path: str, fitted: dict[str, Fitted] | None = None
) -> Comparison:
    """Fit the three classifiers (unless given already fitted), evaluate them on held-out
    rows, rank the forest's feature importances, and save the one with the best test AUC,
    with its feature stages, to ``save_path``."""
    fitted = fitted or {name: fit(prepared, name) for name in MODEL_NAMES}
    metrics = {name: test_metrics(f, prepared) for name, f in fitted.items()}
    rows = {name: m.first() for name, m in metrics.items()}
    aucs = {name: row["auc"] or 0.0 for name, row in rows.items()}
    best = max(MODEL_NAMES, key=lambda n: (aucs[n], -MODEL_NAMES.index(n)))
    full_pipeline(prepared, fitted[best].model).save(save_path)
    table = spark.createDataFrame([rows[name] for name in MODEL_NAMES], metrics[MODEL_NAMES[0]].schema)
    ranked = importances(spark, fitted["random_forest"].model)
    return Comparison(table, fitted, best, save_path, ranked, aucs)


def score_with_saved(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Load a saved model and score raw model rows with it."""
    return score_rows(PipelineModel.load(path), rows)


FOREST_GRID = {"num_trees": (50, 100, 200), "max_depth": (3, 5, 10)}


def fold_column(folds: int = 3, seed: int = SEED):
    """Cross-validation fold from a hash of the id: stable under any partitioning."""
    digest = F.md5(F.concat(F.lit(f"fold:{seed}:"), F.col("id").cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def tune_forest(
    spark: SparkSession,
    prepared: Prepared,
    save_path: str,
    grid: dict[str, tuple[int, ...]] = FOREST_GRID,
    folds: int = 3,
    parallelism: int = 4,
) -> DataFrame:
    """Three-fold cross-validation of the forest over tree count and depth, by AUC; the
    best setting is refit on all training rows, saved with its feature stages, and its test
    AUC reported."""
    rf = forest(prepared)
    params = (
        ParamGridBuilder().addGrid(rf.numTrees, list(grid["num_trees"])).addGrid(rf.maxDepth, list(grid["max_depth"])).build()
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", weightCol="weight", metricName="areaUnderROC")
    cv = CrossValidator(
        estimator=rf,
        estimatorParamMaps=params,
        evaluator=evaluator,
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
        seed=SEED,
    )
    train = counted(prepared, prepared.train.withColumn("fold", fold_column(folds)), "fold").cache()
    try:
        cv_model = cv.fit(in_few_parts(train))
    finally:
        train.unpersist()
    full_pipeline(prepared, cv_model.bestModel).save(save_path)
    tested = score(cv_model.bestModel, counted(prepared, prepared.test), keep=("weight",))
    test_auc = roc_auc(tested, "probability", weight="weight").first()["auc"]
    metrics = list(cv_model.avgMetrics)
    best_i = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = []
    for i, pm in enumerate(params):
        settings = {p.name: v for p, v in pm.items()}
        rows.append(
            (
                int(settings["numTrees"]),
                int(settings["maxDepth"]),
                float(metrics[i]),
                i == best_i,
                float(test_auc) if i == best_i and test_auc is not None else None,
            )
        )
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, mean_cv_auc double, is_best boolean, test_auc double"
    )
