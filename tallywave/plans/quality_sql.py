"""DuckDB SQL reference queries for the data quality jobs."""

from tallywave.plans.inputs_sql import (
    CELLS,
    SUMMARY_STATS,
    FEATURES,
    MODEL_ROWS,
    POOLED,
    unpivot_sql,
)

_KEY_COUNTS = f"""
key_counts AS (
    SELECT survey_year, var_name, x, coalesce(printf('%.1f', x), 'null') AS code_text, count(*) AS n_rows
    FROM (
        SELECT survey_year, {unpivot_sql("genhlth, _sex, _imprace, _age_g, _educag, _bmi5cat, diabete4, exerany2")}
        FROM pooled
    )
    GROUP BY ALL
)"""

WAVE_INVENTORY = f"""{CELLS},
filled AS (SELECT survey_year, column_name, count(raw_value) AS n_filled, count(*) AS n FROM cells GROUP BY ALL),
waves AS (SELECT survey_year, max(n) AS wave_rows, count(*)::INT AS wave_columns FROM filled GROUP BY ALL),
names AS (SELECT column_name, count(*)::INT AS n_waves FROM filled GROUP BY ALL)
SELECT survey_year, column_name, n_filled IS NOT NULL AS is_present, n_waves, n_waves = 5 AS is_shared, n_filled,
    wave_rows, wave_columns
FROM (SELECT *, unnest([2020, 2021, 2022, 2023, 2024]) AS survey_year FROM names)
JOIN waves USING (survey_year) LEFT JOIN filled USING (survey_year, column_name)"""

RECODE_AUDIT = f"""{CELLS}
SELECT survey_year, column_name AS var_name,
    count(*) FILTER (treatment = 'missing') AS n_to_null, count(*) FILTER (treatment = 'zero') AS n_to_zero,
    (sum(count(*)) OVER wave)::BIGINT AS wave_hits, (count(*) OVER wave)::INT AS wave_variables
FROM cells WHERE treatment IN ('missing', 'zero')
GROUP BY survey_year, column_name WINDOW wave AS (PARTITION BY survey_year)"""

DESIGN_CHECK = f"""{POOLED}
SELECT survey_year, var_name, true AS is_present, count(*) - count(x) AS n_null, count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (x < 0) AS n_negative, if(var_name = '_llcpwt', NULL, count(DISTINCT x)) AS n_distinct,
    n_null = 0 AND (var_name <> '_llcpwt' OR n_zero + n_negative = 0) AS passed
FROM (SELECT survey_year, {unpivot_sql("_llcpwt, _ststr, _psu")} FROM pooled) GROUP BY survey_year, var_name"""

WEIGHT_PROFILE = f"""{POOLED}
SELECT survey_year, count(*) AS n_rows, count(w) AS n_weights, min(w) AS weight_min, max(w) AS weight_max,
    avg(w) AS weight_mean, sum(w) AS weight_sum, median(w) AS weight_median, stddev_samp(w) AS weight_std,
    if(count(w) >= 3 AND min(w) = max(w), 0, skewness(w)) AS weight_skewness,
    count(*) FILTER (w = 0) AS n_zero, count(*) FILTER (w < 0) AS n_negative
FROM (SELECT survey_year, _llcpwt AS w FROM pooled) GROUP BY ALL"""

RANGE_AUDIT = f"""{POOLED}
SELECT survey_year, count(*) AS n_rows, count(_bmi5_scaled) AS n_bmi, count(*) FILTER (_bmi5_scaled < 12) AS n_bmi_low,
    count(*) FILTER (_bmi5_scaled > 80) AS n_bmi_high, count(*) FILTER (_age80 = 80) AS n_age_top_coded
FROM pooled GROUP BY ALL"""

MISSING_PROFILE = f"""{CELLS},
by_wave AS (
    SELECT survey_year::VARCHAR AS wave_name, column_name, count(*) - count(x) AS n_null, count(*) AS n
    FROM (
        SELECT survey_year, column_name, x FROM cells
        UNION ALL SELECT survey_year, flag_name, x FROM flags
        UNION ALL SELECT survey_year, {unpivot_sql("state_fips, _bmi5_scaled")} FROM pooled
    )
    GROUP BY ALL
),
counts AS (
    SELECT * FROM by_wave
    UNION ALL SELECT 'pooled', column_name, sum(n_null), sum(n) FROM by_wave GROUP BY ALL HAVING count(*) = 5
    UNION ALL SELECT 'pooled', 'pooled_weight', count(*) - count(pooled_weight), count(*) FROM pooled
)
SELECT wave_name, column_name,
    (row_number() OVER (PARTITION BY wave_name ORDER BY n_null DESC, lower(column_name)))::INT AS rank_no,
    n_null::BIGINT AS n_null, 100 * n_null / n AS pct_null
FROM counts WHERE n_null > 0 QUALIFY rank_no <= if(wave_name = 'pooled', 30, 50)"""

FREQUENCY_TABLE = f"""{POOLED}, {_KEY_COUNTS}
SELECT survey_year, k.var_name, code_text, if(x IS NULL, 'Missing', coalesce(code_label, code_text)) AS code_label,
    n_rows, 100 * n_rows / sum(n_rows) OVER (PARTITION BY survey_year, k.var_name) AS pct
FROM key_counts k LEFT JOIN codebook c ON c.var_name = k.var_name AND code_value = x"""

QUALITY_REPORT = f"""{CELLS}, {_KEY_COUNTS}
SELECT survey_year, 'overview' AS section, 'all' AS var_name, unnest(['rows', 'columns']) AS metric,
    unnest([count(DISTINCT respondent_id), count(DISTINCT column_name)])::DOUBLE AS metric_value
FROM cells GROUP BY survey_year
UNION ALL
SELECT survey_year, 'weight', '_llcpwt', unnest(['min', 'max', 'mean', 'median', 'std', 'sum']),
    unnest([min(_llcpwt), max(_llcpwt), avg(_llcpwt), median(_llcpwt), stddev_samp(_llcpwt), sum(_llcpwt)])
FROM pooled GROUP BY survey_year
UNION ALL
SELECT survey_year, 'missing', column_name, 'n_null', count(*) FROM cells WHERE x IS NULL GROUP BY ALL
UNION ALL
SELECT survey_year, 'distribution', var_name, code_text, n_rows FROM key_counts
UNION ALL
SELECT survey_year, 'flags', flag_name, unnest(['n_one', 'n_zero', 'n_null']),
    unnest([count(*) FILTER (x = 1), count(*) FILTER (x = 0), count(*) FILTER (x IS NULL)])
FROM flags GROUP BY survey_year, flag_name"""

AVAILABILITY_BY_WAVE = f"""{MODEL_ROWS}
SELECT survey_year, var_name, count(*) AS n_rows, count(x) AS n_present, count(x) / count(*) AS present_share
FROM (SELECT survey_year, {unpivot_sql(FEATURES + ", prev_health_high")} FROM study) GROUP BY ALL"""

POOLING_REPORT = f"""{POOLED}
SELECT coalesce(survey_year::VARCHAR, 'pooled') AS wave_name, count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM pooled) AS row_pct, sum(_llcpwt) AS weight_sum,
    sum(pooled_weight) AS pooled_weight_sum, pooled_weight_sum / nullif(weight_sum, 0) AS weight_ratio,
    if(survey_year IS NULL, pooled_weight_sum, weight_sum) AS population
FROM pooled GROUP BY ROLLUP (survey_year)"""

DESCRIBE_MEASURES = f"""{POOLED}
SELECT var_name, count(x) AS n_values, {SUMMARY_STATS}
FROM (SELECT {unpivot_sql("physhlth, menthlth, poorhlth, children, _age80, _bmi5_scaled, pooled_weight")} FROM pooled)
GROUP BY ALL"""

WEIGHT_HISTOGRAM = f"""{POOLED}
SELECT bin_no, pow(10, bin_no / 10) AS lower_edge, pow(10, (bin_no + 1) / 10) AS upper_edge, count(*) AS n_rows,
    sum(pooled_weight) AS weight_sum, count(*) / sum(count(*)) OVER () AS row_share
FROM (SELECT floor(10 * log10(pooled_weight))::INT AS bin_no, pooled_weight FROM pooled WHERE pooled_weight > 0)
GROUP BY bin_no"""

RELEASE_CHECKS = f"""{CELLS}
SELECT 'rows_kept' AS check_name, survey_year::VARCHAR AS wave_name, count(*)::DOUBLE AS observed, true AS passed
FROM pooled GROUP BY ALL
UNION ALL
SELECT 'design_valid', survey_year::VARCHAR, count(*) - count(*) FILTER (_ststr + _psu IS NOT NULL AND _llcpwt > 0) n,
    n = 0
FROM pooled GROUP BY survey_year
UNION ALL
SELECT 'codes_left', survey_year::VARCHAR, count(code_value), count(code_value) = 0
FROM cells LEFT JOIN codebook c ON var_name = column_name AND code_value = x AND c.treatment <> 'answer'
GROUP BY survey_year
UNION ALL
SELECT 'population', survey_year::VARCHAR, sum(_llcpwt), coalesce(sum(_llcpwt) BETWEEN 250e6 AND 265e6, false)
FROM pooled GROUP BY survey_year
UNION ALL
SELECT 'pool_ratio', 'pooled', sum(pooled_weight) / nullif(sum(_llcpwt), 0) r, coalesce(abs(r - 0.2) <= 1e-6, false)
FROM pooled
UNION ALL
SELECT 'mean_weight', 'pooled', avg(sample_weight) m, coalesce(abs(m - 1) <= 1e-6, false) FROM pooled"""
