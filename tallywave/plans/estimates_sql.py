"""DuckDB reference queries for the national estimates."""

from tallywave.plans.inputs_sql import BASE_FEATURES, CELLS, POOLED, unpivot_sql, rate

PREVENTIVE_RATE_BY_EDUCATION = f"""{POOLED}
SELECT _educag, count(*) AS n_rows, sum(pooled_weight) AS weight_sum, {rate("prev_health_high")} AS high_rate,
    {rate("prev_health_score")} AS mean_score
FROM pooled WHERE _educag + prev_health_score + pooled_weight IS NOT NULL GROUP BY ALL"""

PREVALENCE_BY_WAVE = f"""{CELLS}
SELECT survey_year, flag_name, count(*) FILTER (x = 1) AS n_one, count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (x IS NULL) AS n_null, {rate("x", "_llcpwt")} AS rate
FROM flags GROUP BY ALL"""


def _standard_errors_sql(features: str, outcomes: str) -> str:
    return f"""{POOLED},
design AS (SELECT * FROM pooled WHERE _ststr + _psu IS NOT NULL AND pooled_weight > 0),
answers AS (
    SELECT * FROM (SELECT *, {unpivot_sql(outcomes, "outcome")} FROM (
        SELECT *, {unpivot_sql(features, "feature", "group_code")} FROM design
    ))
    WHERE group_code + x IS NOT NULL
),
rates AS (
    SELECT feature, group_code, outcome, count(*) AS n_rows, {rate("x")} AS rate, sum(pooled_weight) AS total
    FROM answers GROUP BY ALL
),
clusters AS (
    SELECT feature, group_code, outcome, n_rows, rate, survey_year, _ststr, _psu,
        sum(pooled_weight * (x - rate) / total) AS z
    FROM answers JOIN rates USING (feature, group_code, outcome) GROUP BY ALL
),
sizes AS (SELECT survey_year, _ststr, count(DISTINCT _psu) AS n FROM design GROUP BY ALL),
strata AS (
    SELECT feature, group_code, outcome, n_rows, rate, survey_year, _ststr, n, sum(z) AS z1, sum(z * z) AS z2
    FROM clusters JOIN sizes USING (survey_year, _ststr) GROUP BY ALL
),
errors AS (
    SELECT feature, group_code, outcome, n_rows, rate,
        sqrt(sum(if(n > 1, greatest(n * z2 - z1 * z1, 0) / (n - 1), z2))) AS std_error, n_rows < 50 AS is_unstable
    FROM strata GROUP BY ALL
)"""


STATE_PREVALENCE_ERRORS = f"""{_standard_errors_sql("state_fips", "recent_checkup, got_flushot, has_exercise, ever_smoked")}
SELECT group_code::BIGINT AS state_fips, * EXCLUDE (feature, group_code) FROM errors"""

GROUP_PREVALENCE_ERRORS = f"""
{_standard_errors_sql(BASE_FEATURES, "recent_checkup, got_flushot, has_exercise, non_smoker, prev_health_high")}
SELECT * FROM errors"""
