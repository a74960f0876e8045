"""Tests for partitioning large surveys when computing design-based standard errors."""

import re

import numpy as np
from pyspark.sql import functions as F

from tallywave.codebook import SurveyDesign
from tallywave.operators import design_errors
from tests.support import find_plan_nodes, rows, values

DESIGN = SurveyDesign("w", "stratum", "psu")


def make_survey_df(spark, n_rows):
    """Build a skewed survey with three rows per primary sampling unit (PSU) and half of the PSUs in one stratum."""
    design_exprs = (
        "2020 AS survey_year",
        "IF(id div 3 % 2 = 0, 0, id div 3 % 200) AS stratum",
        "id div 3 AS psu",
    )
    return spark.range(n_rows).selectExpr(
        *design_exprs, "2 + sin(id) AS w", "id % 5 AS g", "int(cos(id * 7) > 0) AS x"
    )


def test_partition_count_scales_without_changing_standard_errors(spark, monkeypatch):
    def compute_estimates():
        means_df = design_errors.survey_means(
            make_survey_df(spark, 6000), ["g"], ["x"], DESIGN
        )
        return means_df.select("group_code", "n_rows", "rate", "std_error")

    expected = rows(compute_estimates(), "group_code")
    monkeypatch.setattr(design_errors, "PAIRS_PER_TASK", 300)
    [psu_exchange] = [
        exchange
        for exchange in find_plan_nodes(compute_estimates(), "Exchange")
        if "psu" in exchange
    ]
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", psu_exchange)[1]) >= 40
    np.testing.assert_allclose(rows(compute_estimates(), "group_code"), expected)


def test_skewed_stratum_is_split_across_partitions_on_psu_boundaries(spark):
    repartitioned_df, _ = design_errors._repartition_by_stratum(
        make_survey_df(spark, 6000), ["survey_year", "stratum"], "psu", task_rows=300
    )
    with_partition_id = repartitioned_df.withColumn("task", F.spark_partition_id())
    partition_sizes = values(with_partition_id.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 900
    assert with_partition_id.select("psu", "task").distinct().count() == 2000
