"""Evaluation of binary predictions on held-out rows, as Spark aggregations.

The area under the ROC curve is the share of (positive, negative) pairs in which the
positive row scores higher, ties counting one half. The exact form needs, for every
distinct score, the number of negatives scoring lower: a running total in score order,
computed with range partitioning so that no task holds all distinct scores.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import running_totals_before


def _rows_where(condition: Column, weight: str | None) -> Column:
    """The number of rows that meet a condition; with ``weight``, each stands for so many."""
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0)).cast("long")


def confusion_cells(scored: DataFrame, label: str = "label", prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """One row: tn, fp, fn, tp."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        _rows_where((y == 0) & (p == 0), weight).alias("tn"),
        _rows_where((y == 0) & (p == 1), weight).alias("fp"),
        _rows_where((y == 1) & (p == 0), weight).alias("fn"),
        _rows_where((y == 1) & (p == 1), weight).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    """Accuracy; class-1 precision, recall, F1; and the same weighted by class row counts.
    A ratio with a zero denominator is 0."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    n1, n0 = tp + fn, tn + fp
    return cells.select(
        "*",
        _ratio(tp + tn, total).alias("accuracy"),
        p1.alias("precision"),
        r1.alias("recall"),
        _f1(p1, r1).alias("f1"),
        _ratio(n0 * p0 + n1 * p1, total).alias("weighted_precision"),
        _ratio(n0 * r0 + n1 * r1, total).alias("weighted_recall"),
        _ratio(n0 * _f1(p0, r0) + n1 * _f1(p1, r1), total).alias("weighted_f1"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", weight: str | None = None) -> DataFrame:
    """One row: positives, negatives and the exact tie-aware AUC (null when a class is empty)."""
    rows = scored.filter(F.col(score).isNotNull())
    per_score = rows.groupBy(score).agg(
        _rows_where(F.col(label) == 1, weight).alias("pos"), _rows_where(F.col(label) == 0, weight).alias("neg")
    )
    ordered = running_totals_before(per_score, [F.col(score).asc()], ["neg"])
    return _auc_from(ordered)


def _auc_from(ordered: DataFrame) -> DataFrame:
    pos, neg = F.sum("pos"), F.sum("neg")
    wins = F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") * 0.5))
    agg = ordered.agg(pos.alias("positives"), neg.alias("negatives"), wins.alias("_wins"))
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        auc.alias("auc"),
    )


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """AUC from scores in [0, 1] grouped into ``bins`` equal-width bins (rows in one bin
    count as ties). The per-bin table has at most ``bins`` rows whatever the data size,
    so its running total is a small ordered window."""
    rows = scored.filter(F.col(score).isNotNull())
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = rows.groupBy(b.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ordered = per_bin.withColumn("before_neg", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return _auc_from(ordered)


def class1_probability(probability: str = "probability") -> Column:
    """The positive-class probability from MLlib's probability vector."""
    return F.get(vector_to_array(probability), 1)
