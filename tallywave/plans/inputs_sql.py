"""DuckDB SQL for the study's input datasets, written independently of the Spark code as a cross-check.

Each dataset constant starts a WITH clause that a query extends with further CTEs or a final SELECT.
"""


def format_columns(columns: str, template: str) -> str:
    """Render `template` for each column in a comma-separated list, replacing '#' with the column name."""
    return ", ".join(template.replace("#", name) for name in columns.split(", "))


def unpivot_sql(columns: str, name: str = "var_name", value: str = "x") -> str:
    """Build SELECT expressions that unpivot `columns` into name/value rows, including nulls."""
    quoted_names = format_columns(columns, "'#'")
    return (
        f"unnest([{quoted_names}]) AS {name}, unnest([{columns}]::DOUBLE[]) AS {value}"
    )


def rate(value: str, weight: str = "pooled_weight") -> str:
    """Build a weighted mean expression over rows where both the value and the weight are non-null."""
    return f"sum({value} * {weight}) / nullif(sum({weight}) FILTER ({value} IS NOT NULL), 0)"


def nan_to_null_sql(value: str) -> str:
    """Build SQL that maps NaN to null. Compares strings because DuckDB can optimise `isnan` away on Parquet columns."""
    return f"if({value}::VARCHAR LIKE '%nan', NULL, {value})"


RAW = """
WITH raw AS (
    SELECT 2020 AS survey_year, * FROM wave_2020
    UNION ALL BY NAME SELECT 2021 AS survey_year, * FROM wave_2021
    UNION ALL BY NAME SELECT 2022 AS survey_year, * FROM wave_2022
    UNION ALL BY NAME SELECT 2023 AS survey_year, * FROM wave_2023
    UNION ALL BY NAME SELECT 2024 AS survey_year, * FROM wave_2024
)"""

_DOUBLES = "COLUMNS(* EXCLUDE (survey_year, respondent_id, _state, _ststr, _psu, seqno, idate, imonth, iday, iyear))"

POOLED = f"""{RAW},
numbers AS (
    SELECT survey_year, respondent_id, _state AS state_fips, _ststr, _psu, idate,
        {nan_to_null_sql(_DOUBLES)}
    FROM raw
),
cleaned AS (
    SELECT survey_year, respondent_id, state_fips, _ststr, _psu, idate, _llcpwt, _age80, _ageg5yr, hlthpln1, primins2,
        _bmi5 / 100 AS _bmi5_scaled,
        COLUMNS('^(cellsex|chccopd|chcscnc|chcocnc)'),
        nullif(nullif(COLUMNS(['genhlth', 'checkup1', 'exerany2', 'flushot7', 'smoke100', 'addepev3', 'cvdinfr4',
            'cvdstrk3', 'diabete4', 'persdoc2', 'persdoc3', 'medcost', 'medcost1', 'lastden4']), 7), 9),
        nullif(nullif(COLUMNS(['employ1', 'marital']), 77), 99),
        nullif(nullif(COLUMNS('^(physhlth|menthlth|poorhlth|children|avedrnk.)$'), 77), 99)
            * (COLUMNS('^(physhlth|menthlth|poorhlth|children|avedrnk.)$') <> 88)::INT,
        nullif(nullif(COLUMNS(['weight2', 'alcday4', 'alcday5']), 7777), 9999),
        nullif(_rfsmok3, 9) AS _rfsmok3,
        nullif(nullif(COLUMNS(['_age_g', '_sex', '_imprace', '_educag', '_incomg', '_incomg1', '_bmi5cat']), 9), 14)
    FROM numbers
),
pooled AS (
    SELECT *,
        (checkup1 = 1)::INT AS recent_checkup,
        (flushot7 = 1)::INT AS got_flushot,
        (exerany2 = 1)::INT AS has_exercise,
        (coalesce(persdoc3, persdoc2) = 1)::INT AS has_personal_doctor,
        (genhlth IN (1, 2, 3))::INT AS good_health,
        (smoke100 = 1)::INT AS ever_smoked,
        (diabete4 = 1)::INT AS has_diabetes,
        (addepev3 = 1)::INT AS has_depression,
        (cvdinfr4 = 1)::INT AS has_heart_attack,
        (cvdstrk3 = 1)::INT AS has_stroke,
        (coalesce(primins2, hlthpln1) = 1)::INT AS has_health_plan,
        (medcost1 = 1)::INT AS cost_barrier,
        (_rfsmok3 = 1)::INT AS non_smoker,
        recent_checkup + got_flushot + has_exercise + non_smoker AS prev_health_score,
        (prev_health_score >= 3)::INT AS prev_health_high,
        CASE WHEN survey_year = 2020 THEN _incomg WHEN _incomg1 > 4 THEN 5 ELSE _incomg1 END AS income_group,
        _llcpwt / 5 AS pooled_weight,
        _llcpwt / nullif(avg(_llcpwt) OVER (), 0) AS sample_weight
    FROM cleaned
)"""

BASE_FEATURES = "_age_g, _sex, _imprace, marital, _educag, income_group, employ1"
ACCESS_FEATURES = "has_personal_doctor, has_health_plan, has_health_plan_missing, cost_barrier, cost_barrier_missing"
FEATURES = f"{BASE_FEATURES}, {ACCESS_FEATURES}, _bmi5_scaled, has_depression, state_fips, survey_year"
INDICATORS = (
    "recent_checkup, got_flushot, has_exercise, has_personal_doctor, good_health, ever_smoked, has_diabetes, "
    "has_depression"
)
FLAGS = f"{INDICATORS}, has_heart_attack, has_stroke, has_health_plan, cost_barrier"

MODEL_ROWS = f"""{POOLED},
study AS (
    SELECT * REPLACE ((coalesce(medcost1, medcost) = 1)::INT AS cost_barrier),
        (has_health_plan IS NULL)::INT AS has_health_plan_missing,
        (coalesce(medcost1, medcost) IS NULL)::INT AS cost_barrier_missing
    FROM pooled
),
model_rows AS (
    SELECT *, if(respondent_id IN (SELECT respondent_id FROM holdout_ids), 'test', 'train') AS split
    FROM study WHERE prev_health_high IS NOT NULL
)"""

_WAVE_CELLS = """
    SELECT {year} AS survey_year, respondent_id, column_name, {value} AS raw_value
    FROM (
        SELECT respondent_id, respondent_id AS id, length(COLUMNS('^(seqno|idate|imonth|iday|iyear)$')),
            * EXCLUDE (respondent_id, seqno, idate, imonth, iday, iyear)
        FROM wave_{year}
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (respondent_id))))"""

# All raw columns in long format, recoded using the codebook table. Strings are represented by their length.
CELLS = f"""{POOLED},
raw_cells AS ({" UNION ALL ".join(_WAVE_CELLS.format(year=year, value=nan_to_null_sql("x")) for year in range(2020, 2025))}),
cells AS (
    SELECT survey_year, respondent_id, if(column_name = 'id', 'respondent_id', column_name) AS column_name,
        raw_value, treatment,
        CASE treatment WHEN 'missing' THEN NULL WHEN 'zero' THEN 0 ELSE raw_value END AS x
    FROM raw_cells LEFT JOIN codebook ON var_name = column_name AND code_value = raw_value
),
flags AS (
    SELECT * FROM (SELECT survey_year, _llcpwt, {unpivot_sql(FLAGS, "flag_name")} FROM pooled)
    WHERE CASE flag_name
        WHEN 'has_health_plan' THEN survey_year IN (2020, 2024) WHEN 'cost_barrier' THEN survey_year > 2020 ELSE true
    END
)"""

SUMMARY_STATS = """avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""
