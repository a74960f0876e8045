"""DuckDB reference queries for the cleaning and pooling jobs."""

from tallywave.plans.inputs_sql import CELLS, FLAGS, MODEL_ROWS, POOLED, format_columns

CLEAN_WAVES = f"""{POOLED}
SELECT respondent_id, survey_year, state_fips, genhlth, physhlth, children, employ1, weight2, _rfsmok3, _educag,
    _bmi5_scaled, {FLAGS}, _llcpwt / nullif(avg(_llcpwt) OVER (PARTITION BY survey_year), 0) AS wave_sample_weight
FROM pooled"""

POOL_WAVES = f"""{CELLS},
shared AS (SELECT column_name FROM cells GROUP BY ALL HAVING count(DISTINCT survey_year) = 5),
filled AS (SELECT respondent_id, count(x)::INT AS n_filled FROM cells JOIN shared USING (column_name) GROUP BY ALL)
SELECT respondent_id, survey_year, state_fips, pooled_weight, sample_weight, has_personal_doctor, good_health, n_filled
FROM pooled JOIN filled USING (respondent_id)"""

ADD_NEW_WAVE = f"""{POOLED},
stored AS (
    SELECT stage, survey_year, _llcpwt / (latest - 2019) AS w, w / nullif(avg(w) OVER (PARTITION BY stage), 0) AS scaled
    FROM pooled JOIN (VALUES ('before', 2023), ('added', 2024), ('rerun', 2024)) stages (stage, latest)
        ON survey_year <= latest
)
SELECT stage, survey_year, count(*) AS n_rows, sum(w) AS pooled_weight_sum, sum(scaled) AS sample_weight_sum
FROM stored GROUP BY ALL"""

RECODE_BY_CODEBOOK = f"""{CELLS}
SELECT respondent_id, survey_year,
    {format_columns("genhlth, physhlth, children, employ1, height3, _bmi5cat, income3", "max(x) FILTER (column_name = '#') #")},
    count(*) FILTER (treatment = 'missing')::INT AS n_to_null, count(*) FILTER (treatment = 'zero')::INT AS n_to_zero
FROM cells GROUP BY ALL"""

STACK_RENAMED_VARIABLES = f"""{POOLED}
SELECT respondent_id, survey_year, coalesce(persdoc3, persdoc2) AS personal_doctor,
    coalesce(alcday4, alcday5) AS alcohol_days, coalesce(avedrnk4, avedrnk3) AS usual_drinks,
    coalesce(chccopd3, chccopd2) AS lung_disease, coalesce(chcscnc1, chcscncr) AS skin_cancer,
    coalesce(chcocnc1, chcocncr) AS other_cancer, coalesce(cellsex3, cellsex2, cellsex1, cellsex) AS mobile_sex,
    lastden4 AS last_dentist
FROM pooled"""

BUILD_MODEL_TABLE = f"""{MODEL_ROWS}
SELECT respondent_id, survey_year, income_group, has_health_plan, has_health_plan_missing, cost_barrier,
    cost_barrier_missing, non_smoker, prev_health_score, prev_health_high, sample_weight
FROM study"""
