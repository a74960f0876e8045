"""DuckDB SQL reference queries for the feature encoding jobs."""

from tallywave.plans.inputs_sql import (
    ACCESS_FEATURES,
    FEATURES,
    MODEL_ROWS,
    format_columns,
    unpivot_sql,
)

# Model rows unpivoted to one row per respondent and feature, with the feature's position and training statistics.
_PROFILED = f"""{MODEL_ROWS},
long AS (SELECT respondent_id, split, {unpivot_sql(FEATURES, "feature")}, unnest(range(1, 17)) AS place FROM model_rows),
counts AS (SELECT feature, x, count(*) AS n FROM long WHERE split = 'train' AND x IS NOT NULL GROUP BY ALL),
coded AS (SELECT feature, list(x ORDER BY x) AS levels, first(x ORDER BY n DESC, x) AS usual FROM counts GROUP BY ALL),
middles AS (
    SELECT feature, median(x) AS middle, count(x) < count(*) AS has_nulls FROM long WHERE split = 'train' GROUP BY ALL
),
profiled AS (
    SELECT *, coalesce(x, usual) AS by_mode, coalesce(x, middle) AS by_median,
        (by_median - avg(by_median) FILTER (split = 'train') OVER same)
            / coalesce(nullif(stddev_pop(by_median) FILTER (split = 'train') OVER same, 0), 1) AS z,
        array_to_string([(level = by_mode)::INT FOR level IN levels], '') AS bits
    FROM long JOIN middles USING (feature) LEFT JOIN coded USING (feature) WINDOW same AS (PARTITION BY feature)
),
state_labels AS (
    SELECT by_mode::BIGINT AS state_fips, p.split, if(p.split = 'train', prev_health_high, NULL) AS y
    FROM profiled p JOIN model_rows USING (respondent_id) WHERE feature = 'state_fips'
),
state_means AS (
    SELECT state_fips, count(y) AS n_train, count(*) - count(y) AS n_test, avg(y) AS label_mean,
        sum(sum(y)) OVER () / sum(count(y)) OVER () AS prior_mean,
        prior_mean + coalesce((label_mean - prior_mean) / (1 + exp(-(n_train - 20) / 10)), 0) AS state_encoded
    FROM state_labels GROUP BY state_fips
)"""

_INDEXED = f"""{MODEL_ROWS},
known AS (
    SELECT DISTINCT state_fips, dense_rank() OVER (ORDER BY state_fips) AS place
    FROM model_rows WHERE split = 'train' AND state_fips IS NOT NULL
),
indexed AS (
    SELECT respondent_id, split,
        least(greatest(trunc(_age_g), 0), 6)::INT AS age_index,
        least(greatest(trunc(_sex), 0), 2)::INT AS sex_index,
        least(greatest(trunc(_imprace), 0), 6)::INT AS race_index,
        least(greatest(trunc(marital), 0), 7)::INT AS marital_index,
        least(greatest(trunc(_educag), 0), 4)::INT AS education_index,
        least(greatest(trunc(income_group), 0), 5)::INT AS income_index,
        least(greatest(trunc(employ1), 0), 9)::INT AS employment_index,
        least(coalesce(place, 0), 54)::INT AS state_index,
        survey_year - 2019 AS year_index,
        prev_health_high, sample_weight
    FROM model_rows LEFT JOIN known USING (state_fips)
)"""

_AUDITED = (
    "age_index, sex_index, race_index, marital_index, education_index, income_index, employment_index, "
    "state_index, year_index, prev_health_high, sample_weight"
)

IMPUTE_AND_SCALE = f"""{_PROFILED}
SELECT respondent_id, split, {format_columns(ACCESS_FEATURES + ", has_depression", "max(by_mode) FILTER (feature = '#')::INT AS #")},
    max((x IS NULL)::INT) FILTER (feature = '_bmi5_scaled') AS bmi_missing,
    max(by_median) FILTER (feature = '_bmi5_scaled') AS bmi_filled, max(z) FILTER (feature = '_bmi5_scaled') AS bmi_z
FROM profiled GROUP BY ALL"""

EMBEDDING_INDICES = (
    f"{_INDEXED} SELECT * EXCLUDE (prev_health_high, sample_weight) FROM indexed"
)

ENCODED_FEATURE_AUDIT = f"""{_INDEXED}
SELECT split, var_name, count(*) AS n_rows, count(*) - count(x) AS n_null, count(DISTINCT x) AS n_distinct,
    count(*) FILTER (x = 0) AS n_zero, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_pop(x) AS std_value
FROM (SELECT split, {unpivot_sql(_AUDITED)} FROM indexed) GROUP BY ALL"""

ONE_HOT_INPUTS = f"""{_PROFILED}
SELECT respondent_id, split,
    concat(
        string_agg(bits, '' ORDER BY place) FILTER (place <= 7 OR feature = 'state_fips'),
        string_agg(if(x IS NULL, '01', '10'), '' ORDER BY place)
            FILTER (has_nulls AND (place <= 7 OR feature = 'state_fips'))
    ) AS branch_1,
    concat(
        {format_columns("has_health_plan, cost_barrier", "max(by_mode::INT) FILTER (feature = '#')")},
        {format_columns("has_personal_doctor, has_depression", "max(by_mode::INT) FILTER (feature = '#')")},
        max((x IS NULL)::INT) FILTER (feature = '_bmi5_scaled'),
        {format_columns("has_health_plan_missing, cost_barrier_missing", "max(x::INT) FILTER (feature = '#')")},
        max(bits) FILTER (feature = 'survey_year')
    ) AS branch_2,
    max(z) FILTER (feature = '_bmi5_scaled') AS bmi_z
FROM profiled GROUP BY ALL"""

DUMMY_DESIGN = f"""{_PROFILED}
SELECT respondent_id, split, (1 + sum(len(levels) - 1))::INT AS n_terms,
    concat_ws(',', 'intercept', string_agg(feature || '_' || printf('%g', level), ',' ORDER BY place)
        FILTER (list_position(levels, level) > 1)) AS active_terms
FROM (SELECT *, if(feature IN ('has_health_plan', 'cost_barrier'), by_mode, x) AS level FROM profiled WHERE place <= 12)
GROUP BY ALL"""

TARGET_ENCODE_STATE = f"{_PROFILED} SELECT * FROM state_means"

TREE_FEATURE_MATRIX = f"""{_PROFILED}
SELECT respondent_id, split,
    {format_columns("_bmi5_scaled, has_depression, " + ACCESS_FEATURES, "max(by_median) FILTER (feature = '#') AS #")},
    max(level_rank) FILTER (feature = '_age_g') AS age_rank,
    max(level_rank) FILTER (feature = '_educag') AS education_rank,
    max(level_rank) FILTER (feature = 'income_group') AS income_rank,
    string_agg(bits[2:], '' ORDER BY place)
        FILTER (feature IN ('_sex', '_imprace', 'marital', 'employ1', 'survey_year')) AS nominal_bits,
    max(state_encoded) FILTER (feature = 'state_fips') AS state_encoded,
    concat(string_agg((x IS NULL)::INT, '' ORDER BY place) FILTER (has_nulls AND feature <> 'state_fips')) AS null_bits
FROM (SELECT *, coalesce(list_position(levels, by_mode), 0) - 1 AS level_rank FROM profiled)
LEFT JOIN state_means ON state_fips = by_mode
GROUP BY ALL"""
