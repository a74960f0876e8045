"""Principal component analysis (PCA) projection of a vector column."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.functions.sqltext import number, quote


def filter_finite_vectors(df: DataFrame, vector_col: str, length: int) -> DataFrame:
    """Keep rows whose array has exactly `length` elements, all of them finite."""
    is_finite = F.forall(vector_col, lambda element: F.abs(element) < float("inf"))
    return df.filter((F.size(vector_col) == length) & is_finite)


def project_pca(df: DataFrame, vector_col: str, k: int = 2) -> DataFrame:
    """Replace an array column with `k` centred PCA scores (pc_1..) and explained variance ratios (ratio_1..).

    Each component's sign is chosen so that its largest-magnitude loading is positive. If the data has no
    variance, the scores are 0 and the ratios are null.
    """
    vectors_df = df.withColumn(vector_col, array_to_vector(F.col(vector_col)))
    score_exprs, ratios = ["0D"] * k, [None] * k
    # Group by a constant so that empty input yields no rows; an ungrouped summary would fail.
    summary = (
        Summarizer.metrics("mean", "variance")
        .summary(F.col(vector_col))
        .alias("moments")
    )
    summary_row = vectors_df.groupBy(F.lit(True)).agg(summary).first()
    if summary_row and summary_row.moments.variance.toArray().any():
        model = PCA(k=k, inputCol=vector_col, outputCol="_scores").fit(vectors_df)
        vectors_df = (
            model.transform(vectors_df)
            .withColumn(vector_col, vector_to_array(F.col("_scores")))
            .drop("_scores")
        )
        components = model.pc.toArray().T
        signs = np.sign(
            [
                component[np.abs(component).round(12).argmax()]
                for component in components
            ]
        )
        score_means = components @ summary_row.moments.mean.toArray()
        score_exprs = [
            f"({quote(vector_col)}[{i}] - {number(score_means[i])}) * {number(signs[i])}"
            for i in range(k)
        ]
        ratios = model.explainedVariance.toArray().tolist()
    return vectors_df.selectExpr(
        "*",
        *(f"{expr} AS pc_{i}" for i, expr in enumerate(score_exprs, 1)),
        *(f"{number(ratio)} AS ratio_{i}" for i, ratio in enumerate(ratios, 1)),
    ).drop(vector_col)
