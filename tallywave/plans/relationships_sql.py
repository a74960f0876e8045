"""DuckDB SQL queries for the descriptive tables of the relationships analysis."""

from tallywave.plans.inputs_sql import POOLED, unpivot_sql, rate

_FLAGS = "recent_checkup, has_exercise, good_health, has_personal_doctor, ever_smoked, has_depression"
_CORRELATION_COLUMNS = (
    "physhlth, menthlth, _bmi5_scaled, has_personal_doctor, recent_checkup"
)

_COMPLETE_CASES = f"""{POOLED},
complete AS (
    SELECT *, if(has_exercise = 1, 'Active', 'Inactive') AS activity FROM pooled
    WHERE list_count([{_FLAGS}, physhlth, menthlth, _bmi5_scaled, pooled_weight]) = 10
)"""

WEIGHTING_EFFECT = f"""{_COMPLETE_CASES}
SELECT flag_name, count(*) AS n_rows, 100 * avg(x) AS unweighted_pct, 100 * {rate("x")} AS weighted_pct
FROM (SELECT pooled_weight, {unpivot_sql(_FLAGS, "flag_name")} FROM complete) GROUP BY ALL"""

UNHEALTHY_DAYS_DENSITY = f"""{_COMPLETE_CASES},
shapes AS (
    SELECT activity, count(*) AS n_rows, quantile_cont(physhlth, 0.25) AS q1, median(physhlth) AS median_value,
        quantile_cont(physhlth, 0.75) AS q3, stddev_samp(physhlth) * pow(count(*), -0.2) AS bandwidth
    FROM complete GROUP BY ALL
)
SELECT activity, grid_day, n_rows, q1, median_value, q3, bandwidth,
    avg(exp(-pow((grid_day - physhlth) / nullif(bandwidth, 0), 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM (SELECT activity, physhlth, unnest(range(31))::INT AS grid_day FROM complete) JOIN shapes USING (activity)
GROUP BY ALL"""

WEIGHTED_CORRELATIONS = f"""{_COMPLETE_CASES},
answers AS (SELECT respondent_id, pooled_weight AS w, {unpivot_sql(_CORRELATION_COLUMNS)} FROM complete),
centred AS (
    SELECT *, x - sum(w * x) OVER variable / nullif(sum(w) OVER variable, 0) AS d
    FROM answers WINDOW variable AS (PARTITION BY var_name)
)
SELECT a.var_name AS x_name, b.var_name AS y_name, count(*) AS n_rows, {rate("a.d * b.d", "a.w")} AS covariance,
    CASE
        WHEN x_name = y_name THEN 1
        WHEN {rate("a.d * a.d", "a.w")} > 0 AND {rate("b.d * b.d", "a.w")} > 0
        THEN covariance / sqrt({rate("a.d * a.d", "a.w")} * {rate("b.d * b.d", "a.w")})
    END AS correlation
FROM centred a JOIN centred b USING (respondent_id) GROUP BY x_name, y_name"""

GOOD_HEALTH_BY_DEPRESSION_ACTIVITY = f"""{_COMPLETE_CASES}
SELECT activity, depression, count(*) AS n_rows, 100 * {rate("good_health")} AS good_health_pct
FROM (SELECT *, unnest(['All', if(has_depression = 1, 'Diagnosed', 'Not Diagnosed')]) AS depression FROM complete)
GROUP BY ALL"""
