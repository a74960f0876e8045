"""DuckDB SQL queries for the state-level tables."""

from tallywave.plans.inputs_sql import (
    SUMMARY_STATS,
    INDICATORS,
    POOLED,
    format_columns,
    unpivot_sql,
    rate,
)

_PROFILES = f"""{POOLED},
profiles AS (
    SELECT state_fips, count(*) AS n_rows, {format_columns(INDICATORS, rate("#") + " AS #")}
    FROM pooled WHERE state_fips + pooled_weight IS NOT NULL GROUP BY ALL
)"""

STATE_SUMMARY = f"""{_PROFILES}
SELECT state_fips, state_name, state_abbr, is_territory, n_rows, {INDICATORS},
    list_count([{INDICATORS}])::INT AS n_indicators
FROM profiles LEFT JOIN states USING (state_fips)"""

STATE_TOP_BOTTOM = f"""{_PROFILES},
rates AS (
    SELECT state_fips, state_name,
        {unpivot_sql("recent_checkup, got_flushot, has_exercise, good_health", "indicator_name", "rate")}
    FROM profiles JOIN states USING (state_fips)
)
SELECT indicator_name, side,
    (row_number() OVER (
        PARTITION BY indicator_name, side ORDER BY round(if(side = 'top', -rate, rate), 9), state_fips
    ))::INT AS rank_no,
    state_fips, state_name, rate
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM rates WHERE rate IS NOT NULL) QUALIFY rank_no <= 5"""

STATE_RATE_SPREAD = f"""{_PROFILES}
SELECT indicator_name, count(x) AS n_states, {SUMMARY_STATS}
FROM (SELECT {unpivot_sql(INDICATORS, "indicator_name")} FROM profiles) GROUP BY ALL"""

HEALTH_PLAN_BY_STATE_WAVE = f"""{POOLED}
SELECT state_fips, state_name, state_abbr,
    {rate("if(survey_year = 2020, has_health_plan, NULL)", "_llcpwt")} AS has_health_plan_2020,
    {rate("if(survey_year = 2024, has_health_plan, NULL)", "_llcpwt")} AS has_health_plan_2024
FROM pooled LEFT JOIN states USING (state_fips)
WHERE state_fips + has_health_plan + _llcpwt IS NOT NULL GROUP BY ALL"""

COST_BARRIER_BY_STATE = f"""{POOLED}
SELECT state_fips, state_name, state_abbr, count(*) AS n_rows, {rate("cost_barrier", "_llcpwt")} AS cost_barrier_rate
FROM pooled LEFT JOIN states USING (state_fips)
WHERE survey_year = 2024 AND state_fips + cost_barrier + _llcpwt IS NOT NULL AND is_territory IS NOT true
GROUP BY ALL"""
