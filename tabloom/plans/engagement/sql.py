"""Independent DuckDB SQL reference queries used to validate the engagement jobs."""

_TARGETS = ("target1", "target2", "target3", "target4")
_STATS = {
    "mean": "avg",
    "median": "median",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}
_LAGS = [f"{target}_{stat}_lag1month" for target in _TARGETS for stat in _STATS]
_IDS = "date_player_id, engagement_date, player_id, as_of_date, yearmonth"
_FEATURES = f"""day_of_week, eligible, birth_city, birth_state_province, birth_country, height_inches, weight,
    primary_position_code, primary_position_name, team_id, status_code, status, {", ".join(_LAGS)}"""

_FEED = """
cells AS (
    SELECT *, CASE WHEN json_valid(cell) THEN CASE WHEN json_type(cell) = 'ARRAY'
        THEN from_json(cell, '["json"]') END END AS objects
    FROM (SELECT feed_date, 'next_day_player_engagement' AS column_name, next_day_player_engagement AS cell
          FROM daily_feed
          UNION ALL SELECT feed_date, 'rosters', rosters FROM daily_feed)),
objects AS (
    SELECT feed_date, column_name, o, (o ->> 'playerId')::BIGINT AS player_id,
        o ->> (CASE column_name WHEN 'rosters' THEN 'gameDate' ELSE 'engagementMetricsDate' END) AS date_text,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(date_text AS DATE) END AS record_date
    FROM (SELECT feed_date, column_name, unnest(objects) AS o FROM cells)),
keyed AS (SELECT * FROM objects WHERE feed_date >= 20200401 AND player_id IS NOT NULL AND record_date IS NOT NULL)"""

_REQUESTS = """
decoded AS (
    SELECT date_player_id, request_date, regexp_full_match(date_player_id, '[0-9]{8}_[0-9]{1,18}') AS well_formed,
        try_strptime(date_player_id[:8], '%Y%m%d')::DATE AS engagement_date,
        try_cast(date_player_id[10:] AS BIGINT) AS player_id,
        CASE WHEN request_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(request_date::VARCHAR, '%Y%m%d')::DATE END AS as_of_date
    FROM forecast_requests),
requests AS (
    SELECT *, strftime(as_of_date, '%Y-%m') AS yearmonth, (isodow(as_of_date) - 1)::INT AS day_of_week
    FROM decoded WHERE well_formed AND engagement_date IS NOT NULL AND as_of_date IS NOT NULL)"""

_TABLES = f"""
WITH {_FEED},
records AS (
    SELECT strftime(record_date, '%Y%m%d') || '_' || player_id AS date_player_id, record_date AS engagement_date,
        player_id, record_date - 1 AS as_of_date, strftime(as_of_date, '%Y-%m') AS yearmonth,
        (isodow(as_of_date) - 1)::INT AS day_of_week,
        {", ".join(f"(o ->> '{target}')::DOUBLE AS {target}" for target in _TARGETS)}
    FROM keyed WHERE column_name = 'next_day_player_engagement'),
roster AS (
    SELECT feed_date, record_date AS as_of_date, player_id, (o ->> 'teamId')::BIGINT AS team_id,
        o ->> 'statusCode' AS status_code, o ->> 'status' AS status
    FROM keyed WHERE column_name = 'rosters'),
monthly AS (
    SELECT player_id, yearmonth,
        {", ".join(f"{agg_fn}({target}) AS {target}_{stat}" for target in _TARGETS for stat, agg_fn in _STATS.items())}
    FROM records GROUP BY ALL),
lags AS (
    SELECT player_id,
        coalesce(lead(m.yearmonth) OVER (PARTITION BY player_id ORDER BY m.yearmonth),
            (SELECT strftime(max(as_of_date) + INTERVAL 1 MONTH, '%Y-%m') FROM records)) AS yearmonth,
        m.yearmonth AS stats_month, {", ".join(f"{lag.removesuffix('_lag1month')} AS {lag}" for lag in _LAGS)}
    FROM monthly m)"""

_FIRST_ROSTER = """QUALIFY row_number() OVER (
    PARTITION BY player_id, as_of_date ORDER BY team_id NULLS LAST, status_code NULLS LAST, status NULLS LAST) = 1"""

_PANEL = f"""{_TABLES},
attributes AS (SELECT *, coalesce(player_for_test_set_and_future_preds, false)::INT AS eligible FROM players),
training AS (
    SELECT {_IDS}, {_FEATURES}, {", ".join(_TARGETS)}
    FROM records
    LEFT JOIN attributes USING (player_id)
    LEFT JOIN (SELECT * FROM roster {_FIRST_ROSTER}) USING (player_id, as_of_date)
    LEFT JOIN lags USING (player_id, yearmonth)),
folds(nfold, first_month, last_month, valid_month) AS (
    VALUES (0, '2020-05', '2021-04', '2021-05'), (1, '2020-06', '2021-05', '2021-06'),
        (2, '2020-07', '2021-06', '2021-07')),
validation AS (SELECT * FROM training JOIN folds ON yearmonth = valid_month WHERE eligible = 1)"""

_SCORING = f"""{_PANEL}, {_REQUESTS},
scoring AS (
    SELECT {_IDS}, {_FEATURES}
    FROM requests
    LEFT JOIN attributes USING (player_id)
    LEFT JOIN (SELECT * FROM roster WHERE feed_date::VARCHAR = strftime(as_of_date, '%Y%m%d') {_FIRST_ROSTER})
        USING (player_id, as_of_date)
    LEFT JOIN lags USING (player_id, yearmonth))"""

ENGAGEMENT_RECORDS = f"{_TABLES} SELECT * FROM records"

ROSTER_RECORDS = f"{_TABLES} SELECT * EXCLUDE (feed_date) FROM roster"

FEED_SNAPSHOT = """
SELECT feed_date, nullif(next_day_player_engagement, '') AS next_day_player_engagement, nullif(rosters, '') AS rosters
FROM daily_feed WHERE feed_date >= 20200401"""

FEED_CELL_AUDIT = f"""
WITH {_FEED},
bad AS (SELECT feed_date, column_name, count(*) AS n FROM objects
        WHERE player_id IS NULL OR record_date IS NULL GROUP BY ALL)
SELECT feed_date, column_name, count(*) AS n_cells, count(*) FILTER (cell IS NULL) AS n_null,
    count(cell) - count(objects) AS n_malformed, count(*) FILTER (len(objects) = 0) AS n_empty,
    coalesce(sum(len(objects)), 0)::BIGINT AS n_records, coalesce(max(n), 0) AS n_bad_keys
FROM cells LEFT JOIN bad USING (feed_date, column_name) GROUP BY ALL"""

FEED_FIELD_INVENTORY = f"""
WITH {_FEED},
found AS (SELECT feed_date, column_name, field_name, json_type(o -> field_name) AS kind
          FROM (SELECT *, unnest(json_keys(o)) AS field_name FROM objects))
SELECT column_name, field_name,
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS inferred_type,
    count(*) AS n_values, min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM found WHERE kind <> 'NULL' GROUP BY ALL"""

TARGET_CORRELATIONS = f"{_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS target_a, '{b}' AS target_b, count(*) AS n_pairs,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM records WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _TARGETS
    for b in _TARGETS
)

MONTHLY_TARGET_STATS = f"{_TABLES} SELECT * FROM monthly"

LAGGED_MONTHLY_STATS = f"{_TABLES} SELECT * FROM lags"

PANEL_TRAINING_SET = f"{_PANEL} SELECT * FROM training"

PANEL_SCORING_SET = f"{_SCORING} SELECT * FROM scoring"

INVALID_REQUESTS = f"""
WITH {_REQUESTS}
SELECT date_player_id, request_date,
    CASE WHEN NOT well_formed THEN 'malformed_key' WHEN engagement_date IS NULL THEN 'impossible_target_day'
        ELSE 'impossible_request_day' END AS reason
FROM decoded ANTI JOIN requests USING (date_player_id)"""

REPLAY_DAY_REQUESTS = f"""{_TABLES}
SELECT DISTINCT date_player_id, 20210426 AS request_date, {", ".join(f"0 AS {target}" for target in _TARGETS)}
FROM records WHERE as_of_date = DATE '2021-04-26'"""

ROLLING_MONTH_FOLDS = f"""{_PANEL}
SELECT nfold, 'train' AS fold_role, date_player_id, yearmonth
FROM records JOIN folds ON yearmonth BETWEEN first_month AND last_month
UNION ALL SELECT nfold, 'valid', date_player_id, yearmonth FROM validation"""

BACKTEST_MAE_TABLE = f"""{_PANEL},
errors AS (
    SELECT nfold, {", ".join(f"avg(abs({t} - coalesce({t}_median_lag1month, 0))) AS {t}" for t in _TARGETS)}
    FROM folds LEFT JOIN validation USING (nfold) GROUP BY nfold)
SELECT coalesce(e.nfold::VARCHAR, 'All') AS nfold, {", ".join(f"avg(e.{t}) AS {t}" for t in _TARGETS)},
    list_avg(flatten(list([{", ".join(f"e.{t}" for t in _TARGETS)}]))) AS all_targets
FROM errors e GROUP BY ROLLUP (e.nfold)"""

_WIDE_CELLS = ", ".join(
    f"""sum({t}) FILTER (nfold = {fold}) AS {t}_fold{fold}_true,
    sum(coalesce({t}_median_lag1month, 0)) FILTER (nfold = {fold} AND {t} IS NOT NULL) AS {t}_fold{fold}_pred"""
    for t in _TARGETS
    for fold in range(3)
)
BACKTEST_PREDICTIONS_WIDE = f"""{_PANEL}
SELECT {_IDS}, {_WIDE_CELLS} FROM validation WHERE coalesce({", ".join(_TARGETS)}) IS NOT NULL GROUP BY ALL"""

MEDIAN_SCORES = f"""{_TABLES}, {_REQUESTS}
SELECT date_player_id,
    {", ".join(f"least(greatest(coalesce({t}_median_lag1month, 0), 0), 100) AS {t}" for t in _TARGETS)}
FROM requests LEFT JOIN lags USING (player_id, yearmonth)"""

_NUMERIC_COLUMNS = ["height_inches", "weight", "eligible", *_LAGS]
_CATEGORICAL_COLUMNS = """player_id day_of_week birth_city birth_state_province birth_country primary_position_code
    primary_position_name team_id status_code status""".split()
_RANGES = ", ".join(
    f"min(coalesce({c}, 0)) AS min_{c}, max(coalesce({c}, 0)) AS max_{c}"
    for c in _NUMERIC_COLUMNS
)
_VOCABULARIES = ", ".join(
    f"list_sort(list_distinct(list_append(list(DISTINCT {c}::VARCHAR), 'unknown'))) AS known_{c}"
    for c in _CATEGORICAL_COLUMNS
)
_SCALED = ", ".join(
    f"CASE WHEN min_{c} = max_{c} THEN 0 ELSE (coalesce({c}, 0) - min_{c}) / (max_{c} - min_{c}) END AS {c}"
    for c in _NUMERIC_COLUMNS
)
_INDEXES = ", ".join(
    f"(coalesce(list_position(known_{c}, {c}::VARCHAR), list_position(known_{c}, 'unknown')) - 1)::BIGINT AS {c}_index"
    for c in _CATEGORICAL_COLUMNS
)
NETWORK_SCORING_INPUTS = f"""{_SCORING},
fitted AS (SELECT {_RANGES}, {_VOCABULARIES} FROM training)
SELECT date_player_id, {_SCALED}, {_INDEXES} FROM scoring, fitted"""
