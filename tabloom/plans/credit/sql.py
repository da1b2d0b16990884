"""Independent DuckDB reference queries for validating the credit jobs."""

from tabloom.plans.sql import column_types, table_without_nan

_APPLICATION_TYPES = column_types("application_train")
_TEXT_COLUMNS = [
    name for name, dtype in _APPLICATION_TYPES.items() if dtype == "string"
]
_BALANCE_NUMERIC_TYPES = {
    name: dtype
    for name, dtype in column_types("pos_balance").items()
    if dtype != "string"
}
_STATUSES = {
    "active": "Active",
    "amortized_debt": "Amortized debt",
    "approved": "Approved",
    "canceled": "Canceled",
    "completed": "Completed",
    "demand": "Demand",
    "returned_to_the_store": "Returned to the store",
    "signed": "Signed",
    "xna": "XNA",
}
_MOMENTS = ", ".join(
    f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_std, min({c})::DOUBLE AS {c}_min, max({c})::DOUBLE AS {c}_max"
    for c in (
        "months_balance",
        "cnt_instalment",
        "cnt_instalment_future",
        "sk_dpd",
        "sk_dpd_def",
    )
)
_SHARES = ", ".join(
    f"count(*) FILTER (name_contract_status = '{status}') / count(*) AS share_{name}"
    for name, status in _STATUSES.items()
)
_DERIVED_FEATURES = """
    amt_income_total / nullif(cnt_fam_members, 0) AS income_div_person,
    amt_income_total / nullif(days_employed, 0) AS income_div_employed,
    days_employed / nullif(days_birth, 0) AS days_employed_div_birth,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_div_income,
    amt_annuity / nullif(amt_credit, 0) AS annuity_div_credit,
    list_avg(ratings) AS ext_source_mean, list_max(ratings) AS ext_source_max, list_min(ratings) AS ext_source_min,
    list_stddev_samp(ratings) AS ext_source_std, list_count(ratings)::INT AS ext_source_count"""

_APPLICATIONS = f"""
train AS {table_without_nan("application_train")},
test AS {table_without_nan("application_test")},
applications AS (SELECT 'train' AS dataset, * FROM train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test),
cleaned AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed),
        [ext_source_1, ext_source_2, ext_source_3] AS ratings
    FROM applications)"""

_BALANCE = f"""
balance AS {table_without_nan("pos_balance")},
per_applicant AS (
    SELECT sk_id_curr, {_MOMENTS}, {_SHARES},
        count(*) FILTER (name_contract_status IS NULL) / count(*) AS share_missing,
        count(*) AS sk_id_prev_count, count(DISTINCT sk_id_prev) AS sk_id_prev_nunique
    FROM balance GROUP BY sk_id_curr)"""

LOADED_APPLICATIONS = f"""
WITH {_APPLICATIONS}
SELECT 'train' AS dataset, * REPLACE ({", ".join(f"nullif({c}, '') AS {c}" for c in _TEXT_COLUMNS)}) FROM train
UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test"""

APPLICATION_RATIO_FEATURES = f"WITH {_APPLICATIONS} SELECT dataset, sk_id_curr, days_employed, {_DERIVED_FEATURES} FROM cleaned"

BALANCE_ROLLUP = f"WITH {_BALANCE} SELECT * FROM per_applicant"

CREDIT_FEATURE_TABLE = f"""
WITH {_APPLICATIONS}, {_BALANCE}
SELECT * FROM (SELECT * EXCLUDE (ratings), {_DERIVED_FEATURES} FROM cleaned) LEFT JOIN per_applicant USING (sk_id_curr)"""

APPLICATION_CATEGORY_CODES = f"""
WITH {_APPLICATIONS}
SELECT dataset, sk_id_curr, {", ".join(f"{c}_index" for c in _TEXT_COLUMNS)} FROM applications """ + " ".join(
    f"""LEFT JOIN (SELECT {c}, row_number() OVER (ORDER BY {c}) - 1 AS {c}_index
        FROM train WHERE {c} IS NOT NULL GROUP BY {c}) USING ({c})"""
    for c in _TEXT_COLUMNS
)

_COLUMN_RANGES = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{dtype}' AS source_type, min({c})::DOUBLE AS min_value,
        max({c})::DOUBLE AS max_value FROM balance"""
    for c, dtype in _BALANCE_NUMERIC_TYPES.items()
)
BALANCE_NARROW_TYPES = f"""
WITH {_BALANCE}
SELECT *, CASE WHEN min_value IS NULL THEN source_type
    WHEN source_type = 'double' THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
    WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int' ELSE 'bigint' END AS chosen_type
FROM ({_COLUMN_RANGES})"""

EMPLOYMENT_DAYS_SUMMARY = """
SELECT count(*) AS n_rows, count(*) FILTER (days_employed = 365243) AS n_sentinel, count(d) AS n_values,
    sum(d)::BIGINT AS sum_value, avg(d) AS mean_value, stddev_samp(d) AS std_value, min(d) AS min_value,
    max(d) AS max_value, count(*) FILTER (d > 0) AS n_positive, n_positive / nullif(n_rows, 0) AS share_positive
FROM (SELECT days_employed, nullif(days_employed, 365243) AS d FROM application_train)"""


def _column_profile(name: str, dtype: str) -> str:
    numeric_expr, text_expr = (
        ("NULL::DOUBLE", name)
        if dtype == "string"
        else (f"{name}::DOUBLE", "NULL::VARCHAR")
    )
    return f"""
    SELECT * FROM (
        SELECT '{name}' AS column_name, '{dtype}' AS data_type, count({name}) AS n_values,
            count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct, avg({numeric_expr}) AS mean_value,
            stddev_samp({numeric_expr}) AS std_value, min({numeric_expr}) AS min_value, median({numeric_expr}) AS median_value,
            max({numeric_expr}) AS max_value
        FROM train)
    LEFT JOIN (
        SELECT {text_expr} AS top_value, count(*) AS top_count FROM train WHERE top_value IS NOT NULL
        GROUP BY top_value ORDER BY top_count DESC, top_value LIMIT 1) ON true"""


APPLICATION_PROFILE = f"""
WITH {_APPLICATIONS}
SELECT *, n_values = 0 AS is_empty, n_distinct = 1 AS is_constant, n_distinct = n_values AND n_values > 0 AS is_unique
FROM ({" UNION ALL ".join(_column_profile(name, dtype) for name, dtype in _APPLICATION_TYPES.items())})"""

BALANCE_NUMERIC_SUMMARY = f"WITH {_BALANCE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75,
        max(x) AS max_value
    FROM (SELECT {c}::DOUBLE AS x FROM balance)"""
    for c in _BALANCE_NUMERIC_TYPES
)
