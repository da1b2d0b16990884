"""Independent DuckDB SQL reference queries used to validate the listing jobs."""

from tabloom.plans.sql import column_types, table_without_nan

_LISTINGS = table_without_nan("listings")


def _parse_number(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[0-9]+(\.[0-9]+)?') THEN {column}::DOUBLE END"


CLEAN_LISTINGS = f"""
SELECT listing_id, municipality_code, prefecture, district, station_name,
    CASE station_minutes WHEN '30分?60分' THEN 45 WHEN '1H?1H30' THEN 75 WHEN '1H30?2H' THEN 105 WHEN '2H?' THEN 120
        ELSE {_parse_number("station_minutes")} END AS station_minutes,
    layout,
    CASE area_m2 WHEN '2000㎡以上' THEN 2000 ELSE {_parse_number("area_m2")} END AS area_m2,
    CASE WHEN built_year = '戦前' THEN 79
        WHEN regexp_full_match(built_year, '(昭和|平成|令和)([0-9][0-9]?|元)年')
        THEN CASE built_year[:2] WHEN '昭和' THEN 99 WHEN '平成' THEN 36 ELSE 6 END
            - replace(built_year[3:-2], '元', '1')::DOUBLE END AS building_age,
    structure, current_use, future_use, city_plan, coverage_ratio, floor_area_ratio,
    CASE WHEN regexp_full_match(trade_period, '[0-9]{{4}}年第[１２３４]四半期')
        THEN trade_period[:4]::DOUBLE + [0.25, 0.50, 0.75, 0.99][instr('１２３４', trade_period[7])] END AS trade_period,
    renovation, trade_notes, price_log
FROM {_LISTINGS}"""

LISTING_EMPTY_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_missing,
        count({c}) = 0 AS is_dropped
    FROM {_LISTINGS}"""
    for c in column_types("listings")
)

LISTING_TEXT_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
        first({c} ORDER BY n DESC, {c}) AS top_value, max(n) AS top_count
    FROM (SELECT {c}, count(*) AS n FROM listings WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c, dtype in column_types("listings").items()
    if dtype == "string"
)
