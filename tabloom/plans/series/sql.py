"""Independent DuckDB reference queries used to validate the time series jobs."""

from tabloom.plans.sql import table_without_nan

_READINGS = table_without_nan("weather_log")
_ORDER_BY_TIME = "ORDER BY observed_at, reading_id"
_BUYER_WINDOW = "PARTITION BY buyer_id ORDER BY purchase_date, purchase_id"
_TOKENS = r"regexp_extract_all(remark, '\p{Han}+|\p{Hiragana}+|[\p{Katakana}ー]+|\p{Latin}+|\p{Nd}+')"

WEATHER_DAILY_CALENDAR = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(observed_at)::DATE, max(observed_at)::DATE, INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM weather_log)
SELECT calendar_date, count(reading_id) AS n_readings, count(*) FILTER (flag_rain = 1) AS n_wet,
    avg(temperature) AS mean_temperature
FROM calendar LEFT JOIN {_READINGS} ON observed_at::DATE = calendar_date GROUP BY calendar_date"""

WEATHER_LAG_BACKFILL = f"""
SELECT *, first_value(weather_lag IGNORE NULLS)
    OVER ({_ORDER_BY_TIME} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS weather_lag_filled
FROM (SELECT reading_id, observed_at, weather, lag(weather) OVER ({_ORDER_BY_TIME}) AS weather_lag FROM weather_log)"""

WEATHER_ROLLING_MEAN = f"""
SELECT reading_id, observed_at,
    (lag(temperature, 2) OVER w + lag(temperature) OVER w + temperature) / 3 AS temperature_mean3
FROM {_READINGS} WINDOW w AS ({_ORDER_BY_TIME})"""

WEATHER_RUNNING_RAIN = f"""
SELECT reading_id, observed_at, flag_rain,
    CASE WHEN flag_rain IS NOT NULL
        THEN sum(flag_rain) OVER ({_ORDER_BY_TIME} ROWS UNBOUNDED PRECEDING) END::BIGINT AS rain_total
FROM weather_log"""

WEATHER_HEAD_TAIL = f"""
SELECT series_end, (row_number() OVER (PARTITION BY series_end {_ORDER_BY_TIME}))::INT AS row_position,
    reading_id, observed_at, weather, flag_rain
FROM ((SELECT 'head' AS series_end, * FROM weather_log {_ORDER_BY_TIME} LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM weather_log ORDER BY observed_at DESC, reading_id DESC LIMIT 5))"""

PURCHASE_LAG_FEATURES = f"""
SELECT *, lag(money) OVER w AS previous_money, lag(purchase_date) OVER w AS previous_date,
    (purchase_date - previous_date)::INT AS days_since_previous
FROM purchases WHERE buyer_id IS NOT NULL WINDOW w AS ({_BUYER_WINDOW})
UNION ALL BY NAME SELECT * FROM purchases WHERE buyer_id IS NULL"""

PURCHASE_ROLLING_MEAN = f"""
SELECT *, CASE WHEN buyer_id IS NOT NULL THEN (money::DOUBLE + lag(money) OVER ({_BUYER_WINDOW})) / 2 END AS money_mean2
FROM purchases"""

PURCHASE_RUNNING_SUM = f"""
SELECT *, CASE WHEN buyer_id IS NOT NULL AND money IS NOT NULL
    THEN sum(money) OVER ({_BUYER_WINDOW} ROWS UNBOUNDED PRECEDING) END::BIGINT AS money_total
FROM purchases"""

REMARK_SEGMENTS = f"""
SELECT reading_id, CASE WHEN remark IS NOT NULL THEN coalesce(array_to_string({_TOKENS}, ' '), '') END AS segmented,
    len({_TOKENS})::INT AS n_tokens
FROM weather_log"""

REMARK_BAG_OF_WORDS = f"""
SELECT reading_id, lower(token) AS term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, count(*) AS term_count
FROM (SELECT reading_id, unnest({_TOKENS}) AS token FROM weather_log)
WHERE length(token) >= 2 GROUP BY reading_id, term"""
