"""Exact evaluation of binary classifiers from a table of y_true and y_prob.

Every metric is computed per group (`by`), usually the model. Rows with a null or NaN probability are excluded.
The work is partitioned by score range, so it tolerates data skew between models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.operators.cumulative import cumulative_by_value
from tallywave.runtime import checkpoint_to_shared_dir

LABEL_COL = "y_true"
PROBABILITY_COL = "y_prob"
PREDICTION_COL = "y_pred"
CUTOFF = 0.5


def _filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter(
        F.col(PROBABILITY_COL).isNotNull() & ~F.isnan(PROBABILITY_COL)
    )


def _is_positive() -> Column:
    return F.col(LABEL_COL).eqNullSafe(1)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _cumulative_counts_by_threshold(
    scores_df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    weight_expr = F.lit(1) if weight is None else F.col(weight)
    aggregates = {
        "points": F.lit(1),
        "rows": F.count("*"),
        "pos": F.sum(F.when(_is_positive(), weight_expr).otherwise(0)),
        "neg": F.sum(F.when(_is_positive(), 0).otherwise(weight_expr)),
    }
    return cumulative_by_value(
        _filter_valid_scores(scores_df),
        by,
        PROBABILITY_COL,
        aggregates,
        descending=True,
    )


def roc_curve(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive counts and rates at every distinct score, with the origin as point_no 0."""
    point = F.struct(
        F.col("cum_points").alias("point_no"),
        F.col(PROBABILITY_COL).alias("threshold"),
        F.col("cum_pos").alias("n_true_pos"),
        F.col("cum_neg").alias("n_false_pos"),
    )
    origin = F.expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS n_true_pos, 0L AS n_false_pos)"
    )
    points = F.when(F.col("cum_points") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        _cumulative_counts_by_threshold(scores_df, by)
        .select(*by, F.inline(points), "total_pos", "total_neg")
        .withColumns(
            {
                "tpr": F.try_divide("n_true_pos", "total_pos"),
                "fpr": F.try_divide("n_false_pos", "total_neg"),
            }
        )
        .drop("total_pos", "total_neg")
    )


def precision_recall_curve(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every distinct score, with the share of positives as the baseline."""
    return _cumulative_counts_by_threshold(scores_df, by).selectExpr(
        *by,
        "cum_points AS point_no",
        f"{PROBABILITY_COL} AS threshold",
        "cum_rows AS n_predicted",
        "cum_pos / cum_rows AS precision_value",
        "try_divide(cum_pos, total_pos) AS recall_value",
        "total_pos / total_rows AS baseline",
    )


def evaluate(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Compute n_rows and the optionally weighted n_positive, auc, average_precision, f1, brier and accuracy.

    Ties count as 0.5 in the AUC. Average precision is the step-wise sum, not the trapezoidal area that
    MLlib reports. F1 is computed for the positive class.
    """
    pos = F.col("pos").cast("double")
    neg = F.col("neg").cast("double")
    probability = F.col(PROBABILITY_COL)
    is_predicted_positive = probability >= cutoff
    true_pos = F.sum(F.when(is_predicted_positive, pos).otherwise(0))
    misclassified = F.sum(F.when(is_predicted_positive, neg).otherwise(pos))
    total = F.sum(pos + neg)
    precision = F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    return (
        _cumulative_counts_by_threshold(scores_df, by, weight)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
            F.sum("pos").alias("n_positive"),
            F.try_divide(
                F.sum(neg * (F.col("cum_pos") - pos / 2)), F.sum(pos) * F.sum(neg)
            ).alias("auc"),
            F.try_divide(F.sum(pos * precision), F.sum(pos)).alias("average_precision"),
            _safe_divide(2 * true_pos, 2 * true_pos + misclassified).alias("f1"),
            F.try_divide(
                F.sum(pos * (1 - probability) ** 2 + neg * probability**2), total
            ).alias("brier"),
            F.try_divide(
                F.sum(F.when(is_predicted_positive, pos).otherwise(neg)), total
            ).alias("accuracy"),
        )
    )


def holdout_metrics(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the model comparison metrics: n_test, n_positive, auc, average_precision, f1 and brier."""
    return (
        evaluate(scores_df, by).withColumnRenamed("n_rows", "n_test").drop("accuracy")
    )


def approx_auc(
    scores_df: DataFrame, by: Sequence[str], max_gap: float = 0.004, bins: int = 4096
) -> DataFrame:
    """Approximate the AUC in one pass without a sort, with bounds auc_low and auc_high at most `max_gap` apart.

    The gap comes from pairs with different scores in the same equal-width bin, whose order is unknown.
    Groups whose scores are so concentrated that the gap exceeds `max_gap` fall back to the exact AUC.
    """
    binned_df = (
        _filter_valid_scores(scores_df)
        .groupBy(*by, F.floor(F.col(PROBABILITY_COL) * bins).alias("bin_no"))
        .agg(
            F.count_if(_is_positive()).alias("pos"),
            F.count_if(~_is_positive()).alias("neg"),
            (F.min(PROBABILITY_COL) < F.max(PROBABILITY_COL)).alias("is_mixed"),
        )
        .withColumn(
            "cum_neg", F.sum("neg").over(Window.partitionBy(*by).orderBy("bin_no"))
        )
    )
    n_pairs = F.sum("pos").cast("double") * F.sum("neg")
    estimates_df = checkpoint_to_shared_dir(
        binned_df.groupBy(*by).agg(
            F.expr("sum(pos + neg) AS n_rows"),
            F.expr("sum(pos) AS n_positive"),
            F.try_divide(F.expr("sum(pos * (cum_neg - neg / 2))"), n_pairs).alias(
                "auc"
            ),
            F.try_divide(
                F.expr("sum(IF(is_mixed, double(pos) * neg, 0))"), n_pairs
            ).alias("gap"),
        )
    )
    exceeds_max_gap = F.coalesce(F.col("gap") > max_gap, F.lit(False))
    fallback_df = estimates_df.filter(exceeds_max_gap).drop("auc")
    if not fallback_df.isEmpty():
        exact_df = evaluate(
            scores_df.join(fallback_df.select(*by), list(by), "left_semi"), by
        ).select(*by, "auc")
        estimates_df = estimates_df.filter(~exceeds_max_gap).unionByName(
            fallback_df.join(exact_df, list(by)).withColumn("gap", F.lit(0.0))
        )
    return estimates_df.selectExpr(
        *by,
        "n_rows",
        "n_positive",
        "auc",
        "IF(auc - gap / 2 < 0, 0, auc - gap / 2) AS auc_low",
        "IF(auc + gap / 2 > 1, 1, auc + gap / 2) AS auc_high",
    )


def classification_report(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    class_names: tuple[str, str] = ("low", "high"),
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Compute support, precision, recall and F1 of the negative and positive class, plus macro and weighted averages."""
    is_predicted_positive = F.col(PROBABILITY_COL) >= cutoff
    confusion_df = (
        _filter_valid_scores(scores_df)
        .groupBy(*by)
        .agg(
            F.count_if(_is_positive() & is_predicted_positive).alias("tp"),
            F.count_if(_is_positive() & ~is_predicted_positive).alias("fn"),
            F.count_if(~_is_positive() & is_predicted_positive).alias("fp"),
            F.count_if(~_is_positive() & ~is_predicted_positive).alias("tn"),
        )
    )
    tp, fn, fp, tn = map(F.col, ("tp", "fn", "fp", "tn"))

    def compute_class_metrics(
        true_pos: Column, false_neg: Column, false_pos: Column
    ) -> list[Column]:
        return [
            _safe_divide(true_pos, true_pos + false_pos),
            _safe_divide(true_pos, true_pos + false_neg),
            _safe_divide(2 * true_pos, 2 * true_pos + false_neg + false_pos),
        ]

    def build_row(name: str, support: Column, metrics: list[Column]) -> Column:
        metric_cols = (
            metric.alias(alias)
            for metric, alias in zip(metrics, ("precision_value", "recall_value", "f1"))
        )
        return F.struct(
            F.lit(name).alias("class_name"), support.alias("support"), *metric_cols
        )

    neg_metrics = compute_class_metrics(tn, fp, fn)
    pos_metrics = compute_class_metrics(tp, fn, fp)
    n_neg = tn + fp
    n_pos = tp + fn
    n_rows = n_neg + n_pos
    rows = F.array(
        build_row(class_names[0], n_neg, neg_metrics),
        build_row(class_names[1], n_pos, pos_metrics),
        build_row(
            "macro avg", n_rows, [(a + b) / 2 for a, b in zip(neg_metrics, pos_metrics)]
        ),
        build_row(
            "weighted avg",
            n_rows,
            [
                _safe_divide(a * n_neg + b * n_pos, n_rows)
                for a, b in zip(neg_metrics, pos_metrics)
            ],
        ),
    )
    return confusion_df.select(*by, F.inline(rows))


def calibration_curve(
    scores_df: DataFrame, by: Sequence[str] = (), bins: int = 5
) -> DataFrame:
    """Compute the mean prediction and observed rate per non-empty equal-width bin. Upper bin edges are inclusive."""
    above_edge_flags = (
        (F.col(PROBABILITY_COL) > edge / bins).cast("int") for edge in range(1, bins)
    )
    return (
        _filter_valid_scores(scores_df)
        .groupBy(*by, sum(above_edge_flags, F.lit(1)).alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(PROBABILITY_COL).alias("mean_predicted"),
            F.avg(_is_positive().cast("int")).alias("observed_rate"),
        )
    )
