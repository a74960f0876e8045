"""DuckDB reference queries for the demographic analysis."""

from tallywave.plans.inputs_sql import POOLED, unpivot_sql, rate

_COMPLETE_CASES = f"""{POOLED},
patched AS (
    SELECT * REPLACE (nullif(employ1, 9) AS employ1, nullif(marital, 9) AS marital, nullif(_ageg5yr, 14) AS _ageg5yr)
    FROM pooled
),
kept AS (SELECT * FROM patched WHERE _educag + employ1 + marital + _ageg5yr IS NOT NULL)"""

DEMOGRAPHIC_ATTRITION = f"""{_COMPLETE_CASES}
SELECT var_name, code_value, count(*) AS n_before,
    count(*) FILTER (respondent_id IN (SELECT respondent_id FROM kept)) AS n_after
FROM (SELECT respondent_id, {unpivot_sql("employ1, _educag, marital, _ageg5yr", value="code_value")} FROM patched)
GROUP BY ALL"""

ANSWER_SHARES_WITHIN_GROUP = f"""{_COMPLETE_CASES}
SELECT breakdown, group_code, count(*) FILTER (x = 0) AS n_no, count(*) FILTER (x = 1) AS n_yes,
    nullif(n_no, 0) / count(*) AS share_no, nullif(n_yes, 0) / count(*) AS share_yes
FROM (
    SELECT 'checkup_by_age' AS breakdown, _age_g AS group_code, recent_checkup AS x FROM kept
    UNION ALL SELECT 'flushot_by_sex', _sex, got_flushot FROM kept
)
WHERE group_code + x IS NOT NULL GROUP BY breakdown, group_code"""

CHECKUP_SHARE_BY_AGE_SEX = f"""{_COMPLETE_CASES}
SELECT _age_g, _sex, count(*) AS n_rows, count(recent_checkup) AS n_answered, avg(recent_checkup) AS plain_mean,
    {rate("recent_checkup")} AS share_of_answered, {rate("coalesce(recent_checkup, 0)")} AS share_of_all
FROM kept WHERE _age_g + _sex IS NOT NULL GROUP BY ALL"""

EXERCISE_BY_EMPLOYMENT = f"""{_COMPLETE_CASES},
shares AS (
    SELECT CASE
            WHEN employ1 IN (1, 2) THEN 'Employed' WHEN employ1 IN (3, 4) THEN 'Unemployed'
            WHEN employ1 = 5 THEN 'Homemaker' WHEN employ1 = 6 THEN 'Student' WHEN employ1 = 7 THEN 'Retired'
            WHEN employ1 = 8 THEN 'Unable to work' ELSE 'Missing'
        END AS employment,
        count(*) AS n_rows, {rate("coalesce(has_exercise, 0)")} AS active_share
    FROM kept GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY round(active_share, 9) NULLS LAST, employment))::INT AS rank_no FROM shares"""

EXERCISE_MEANS_BY_EDUCATION_EMPLOYMENT = f"""{_COMPLETE_CASES},
schooling AS (
    SELECT code_value AS _educag, code_label AS education, max(code_value) OVER (PARTITION BY code_label) AS highest
    FROM codebook WHERE var_name = '_educag' AND treatment = 'answer'
),
numbered AS (SELECT *, (dense_rank() OVER (ORDER BY highest DESC))::INT AS education_no FROM schooling)
SELECT education, coalesce(code_label, 'Missing') AS employment, education_no, count(*) AS n_rows,
    avg(has_exercise) AS exercise_mean
FROM kept JOIN numbered USING (_educag)
LEFT JOIN codebook ON var_name = 'employ1' AND treatment = 'answer' AND code_value = employ1
GROUP BY ALL"""

DEMOGRAPHIC_REPORT = f"""{_COMPLETE_CASES}
SELECT outcome, _imprace, count(*) AS n_rows,
    {rate("if(_educag = 4, x, NULL)")} AS graduated_college,
    {rate("if(_educag = 3, x, NULL)")} AS attended_college,
    {rate("if(_educag = 2, x, NULL)")} AS graduated_high_school,
    {rate("if(_educag = 1, x, NULL)")} AS less_than_high_school
FROM (SELECT *, {unpivot_sql("has_exercise, recent_checkup, got_flushot", "outcome")} FROM kept)
WHERE x + _imprace IS NOT NULL AND _educag IN (1, 2, 3, 4) AND pooled_weight > 0 GROUP BY ALL"""
