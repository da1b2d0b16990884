"""Learners and training loops.

A learner is fitted on a DataFrame with a ``fold_role`` column. It trains on the ``train`` rows and may use the
``valid`` rows only for early stopping. The fitted model adds a ``LABEL_pred`` column for each of its ``labels``.
"""


def get_prediction_column_name(label: str) -> str:
    """Return the name of the prediction column for a label."""
    return f"{label}_pred"
