"""Independent DuckDB SQL reference queries used to validate the score jobs."""

from tabloom.plans.sql import table_without_nan

_SCORES = table_without_nan("model_scores")
_MODELS = ("pred1", "pred2", "pred3")
_BLENDS = "(pred1 + pred2 + pred3) / 3 AS blend_mean, 0.3 * pred1 + 0.3 * pred2 + 0.4 * pred3 AS blend_weighted"

MAX_SCALED_SCORES = f"""
SELECT score_id,
    {", ".join(f"CASE WHEN {c} < 0 THEN 0 WHEN {c} > 1 THEN 1 ELSE {c} END AS {c}_scaled" for c in _MODELS)}
FROM (SELECT score_id, {", ".join(f"{c} / nullif(max({c}) OVER (), 0) AS {c}" for c in _MODELS)} FROM {_SCORES})"""

BLENDED_SCORES = f"SELECT score_id, {_BLENDS}, list_avg([pred1, pred2, pred3]) AS blend_available FROM {_SCORES}"

MODEL_AUCS = (
    f"WITH cases AS (SELECT *, {_BLENDS} FROM {_SCORES} WHERE blend_mean IS NOT NULL) "
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS model_name, count(*) AS n_rows, count(*) FILTER (truth = 1) AS n_positive,
        (sum(mid_rank * truth) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS auc
    FROM (SELECT truth, (rank() OVER (ORDER BY {c}) + count(*) OVER (ORDER BY {c})) / 2 AS mid_rank FROM cases)"""
        for c in (*_MODELS, "blend_mean", "blend_weighted")
    )
)

THRESHOLD_ACCURACY = " UNION ALL ".join(
    f"""SELECT '{c}' AS model_name, count({c}) AS n_rows, count(*) FILTER ({c} >= 0.5) AS n_predicted_one,
        count(*) FILTER (({c} >= 0.5) = (truth = 1)) AS n_correct, n_correct / nullif(n_rows, 0) AS accuracy
    FROM {_SCORES}"""
    for c in _MODELS
)

TOP_SCORED_ROWS = f"""
SELECT (row_number() OVER (ORDER BY pred1 DESC NULLS LAST, score_id))::INT AS row_position, score_id, truth, pred1
FROM {_SCORES} QUALIFY row_position <= 20"""

SORTED_SCORES = f"""
SELECT score_id, row_number() OVER (ORDER BY pred3 DESC NULLS LAST, score_id) AS row_position, pred3 FROM {_SCORES}"""
