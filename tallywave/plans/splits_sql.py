"""DuckDB SQL queries for the saved train/test split and its validation checks."""

from tallywave.plans.inputs_sql import BASE_FEATURES, FEATURES, MODEL_ROWS, unpivot_sql

APPLY_SAVED_HOLDOUT = f"""{MODEL_ROWS}
SELECT respondent_id, split, {FEATURES}, prev_health_high, sample_weight FROM model_rows"""

SPLIT_CHECKS = f"""{MODEL_ROWS}
SELECT 'no_overlap' AS check_name, count(*)::DOUBLE AS observed, count(*) = 0 AS passed
FROM (SELECT respondent_id FROM model_rows GROUP BY ALL HAVING count(DISTINCT split) > 1)
UNION ALL
SELECT 'class_balance',
    abs(avg(prev_health_high) FILTER (split = 'train') - avg(prev_health_high) FILTER (split = 'test')) AS gap,
    coalesce(gap < 0.005, false)
FROM model_rows
UNION ALL
SELECT 'test_share', avg((split = 'test')::INT) AS part, coalesce(part > 0.19 AND part < 0.21, false) FROM model_rows
UNION ALL
SELECT split || '_weights', count(*) - count(*) FILTER (sample_weight > 0) AS n, n = 0 FROM model_rows GROUP BY split
UNION ALL
SELECT split || '_years', count(DISTINCT survey_year) AS n, n = 5 FROM model_rows GROUP BY split"""

DISTINCT_LEVELS = f"""{MODEL_ROWS},
levels AS (
    SELECT feature, level_value, count(*) FILTER (split = 'train') AS n_train, count(*) - n_train AS n_test
    FROM (SELECT split, {unpivot_sql(BASE_FEATURES + ", state_fips, survey_year", "feature", "level_value")} FROM model_rows)
    WHERE level_value IS NOT NULL GROUP BY feature, level_value
)
SELECT feature, level_value,
    if(n_train > 0, row_number() OVER (PARTITION BY feature, n_train > 0 ORDER BY level_value), NULL)::INT AS level_no,
    n_train, n_test
FROM levels"""

BALANCED_WEIGHTS = f"""{MODEL_ROWS}
SELECT respondent_id, prev_health_high, sample_weight,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY prev_health_high)) AS class_weight,
    sample_weight * class_weight AS balanced_weight
FROM model_rows WHERE split = 'train' AND sample_weight > 0"""
