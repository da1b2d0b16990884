"""Independent DuckDB reference queries used to validate the passenger jobs."""

from tabloom.plans.sql import table_without_nan

_TRAIN = table_without_nan("passenger_train")
_ALL_PASSENGERS = f"""(SELECT 'train' AS dataset, * FROM {_TRAIN}
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM {table_without_nan("passenger_test")})"""


def _mode(column: str) -> str:
    return f"""(SELECT {column} FROM passenger_train WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


PASSENGER_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS category, count(*) AS n_rows
    FROM passenger_train WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ("sex", "embarked", "cabin")
)

AGE_HISTOGRAM = f"""
WITH ages AS (SELECT age FROM {_TRAIN} WHERE age IS NOT NULL),
span AS (SELECT if(min(age) = max(age), 0.5, 0) AS pad, min(age) - pad AS low, max(age) + pad AS high FROM ages),
bins AS (
    SELECT i::INT AS bin_index, low + i * (high - low) / 8 AS lower_edge, low + (i + 1) * (high - low) / 8 AS upper_edge
    FROM span, range(8) steps(i) WHERE low IS NOT NULL)
SELECT bins.*, count(age) AS n_rows
FROM bins LEFT JOIN ages ON age >= lower_edge AND (age < upper_edge OR bin_index = 7) GROUP BY ALL"""

OUTLIER_FENCES = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.75) AS q75, q75 - q25 AS iqr,
        q25 - 1.5 * iqr AS lower_fence, q75 + 1.5 * iqr AS upper_fence, min({c}) AS min_value, max({c}) AS max_value
    FROM {_TRAIN}"""
    for c in ("age", "fare")
)

CROSSTAB_SEX_BY_PORT = """
SELECT sex, count(*) FILTER (embarked = 'C') AS port_c, count(*) FILTER (embarked = 'Q') AS port_q,
    count(*) FILTER (embarked = 'S') AS port_s, count(*) - port_c - port_q - port_s AS port_other
FROM passenger_train WHERE sex IS NOT NULL AND embarked IS NOT NULL GROUP BY sex"""

IMPUTED_AGE_AND_CABIN = f"""
SELECT passenger_id, coalesce(age, 0) AS age_fill_zero, coalesce(age, avg(age) OVER ()) AS age_fill_mean,
    coalesce(cabin, '') AS cabin_fill_empty, coalesce(cabin, {_mode("cabin")}) AS cabin_fill_mode
FROM {_TRAIN}"""

SCALED_FARE = f"""
SELECT dataset, passenger_id,
    if(low = high, fare * 0, (fare - centre) / spread) AS fare_standard,
    if(low = high, fare * 0, (fare - low) / (high - low)) AS fare_minmax
FROM {_ALL_PASSENGERS},
    (SELECT avg(fare) AS centre, stddev_pop(fare) AS spread, min(fare) AS low, max(fare) AS high FROM {_TRAIN})"""

PASSENGER_ROW_FEATURES = f"""
SELECT passenger_id, CASE WHEN age >= 0 THEN age END AS age_clean,
    CASE WHEN fare + 1e-5 > 0 THEN ln(fare + 1e-5) END AS fare_log,
    CASE WHEN age_clean < 10 THEN '10代未満' WHEN age_clean < 50 THEN floor(age_clean / 10)::INT || '0代'
        WHEN age_clean < 100 THEN '50代以上' ELSE 'nan' END AS age_bin,
    (age_clean IS NULL)::INT AS age_missing, (embarked IS NULL)::INT AS embarked_missing, sib_sp + parch AS relatives,
    coalesce(sex = 'male' AND embarked = 'S', false)::INT AS male_from_s
FROM {_TRAIN}"""


def _one_hot(column: str) -> str:
    return f"list_transform(known_{column} || [NULL], lambda v: (v IS NOT DISTINCT FROM {column})::INT) AS {column}_onehot"


ONE_HOT_PORT_AND_SEX = f"""
SELECT passenger_id, {_one_hot("embarked")}, {_one_hot("sex")}
FROM passenger_train, (
    SELECT list_sort(list_distinct(list(embarked))) AS known_embarked, list_sort(list_distinct(list(sex))) AS known_sex
    FROM passenger_train)"""


def _count_and_label_encode(column: str) -> str:
    return f"""nullif(count({column}) OVER (PARTITION BY {column}), 0) AS {column}_count,
        dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 AS {column}_index"""


COUNT_AND_LABEL_CODES = f"""
SELECT passenger_id, {_count_and_label_encode("embarked")}, {_count_and_label_encode("cabin")} FROM passenger_train"""

UNSEEN_CABIN_CODES = """
WITH known AS (
    SELECT cabin AS cabin_label, row_number() OVER (ORDER BY cabin) - 1 AS cabin_index,
        count(*) OVER () AS vocabulary_size
    FROM (SELECT cabin FROM passenger_train WHERE cabin IS NOT NULL UNION SELECT 'unknown'))
SELECT * FROM (
    SELECT passenger_id, coalesce(cabin_label, 'unknown') AS cabin_label
    FROM passenger_test LEFT JOIN known ON cabin = known.cabin_label)
JOIN known USING (cabin_label)"""

GROUP_MEAN_FARE = f"""
SELECT passenger_id, sex, CASE WHEN sex IS NOT NULL THEN avg(fare) OVER (PARTITION BY sex) END AS mean_fare_by_sex,
    nullif(count(sex) OVER (PARTITION BY sex), 0) AS n_by_sex
FROM {_TRAIN}"""

CROSSTAB_PAIR_FEATURES = """
SELECT passenger_id, sex, embarked, nullif(count(sex || embarked) OVER (PARTITION BY sex, embarked), 0) AS pair_count,
    pair_count / count(embarked) OVER (PARTITION BY sex) AS pair_rate
FROM passenger_train"""

PASSENGER_FEATURE_TABLE = f"""
SELECT * FROM (SELECT passenger_id, survived FROM passenger_train)
JOIN ({IMPUTED_AGE_AND_CABIN}) USING (passenger_id)
JOIN (SELECT * EXCLUDE (dataset) FROM ({SCALED_FARE}) WHERE dataset = 'train') USING (passenger_id)
JOIN ({PASSENGER_ROW_FEATURES}) USING (passenger_id)
JOIN ({ONE_HOT_PORT_AND_SEX}) USING (passenger_id)
JOIN ({COUNT_AND_LABEL_CODES}) USING (passenger_id)
JOIN (SELECT * EXCLUDE (sex) FROM ({GROUP_MEAN_FARE})) USING (passenger_id)
JOIN (SELECT * EXCLUDE (sex, embarked) FROM ({CROSSTAB_PAIR_FEATURES})) USING (passenger_id)"""

NAME_BAG_OF_WORDS = r"""
SELECT passenger_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, term_count
FROM (
    SELECT passenger_id, term, count(*) AS term_count
    FROM (SELECT passenger_id, unnest(regexp_extract_all(lower(full_name), '[\p{L}\p{N}_]{2,}')) AS term
          FROM passenger_train)
    GROUP BY passenger_id, term QUALIFY count(*) OVER (PARTITION BY term) >= 20)"""


def _impute_and_scale(column: str) -> str:
    mean, low, high = (
        f"(SELECT {agg_func}({column}) FROM {_TRAIN})"
        for agg_func in ("avg", "min", "max")
    )
    return f"coalesce((coalesce({column}, {mean}) - {low}) / nullif({high} - {low}, 0), 0) AS {column}_scaled"


SURVIVAL_MODEL_INPUTS = f"""
SELECT dataset, passenger_id, {_impute_and_scale("pclass")}, {_impute_and_scale("age")},
    {", ".join(f"coalesce(port = '{port}', false)::INT AS embarked_{port.lower()}" for port in "CQS")}
FROM (SELECT *, coalesce(embarked, {_mode("embarked")}) AS port FROM {_ALL_PASSENGERS})"""
