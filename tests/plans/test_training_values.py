"""Tests for the reduced training set used to fit ranges and vocabularies."""

import math
import re

from pyspark.sql.functions import collect_set, sort_array, struct

from tabloom.operators import partitioning
from tabloom.plans.engagement.panel import PANEL_ROLES, load_history
from tests.support import get_final_plan


def test_training_values_cover_all_distinct_values_with_bounded_partitions(
    spark, awkward_tables, output, monkeypatch
):
    records_df, sources = load_history(spark, awkward_tables, output)
    monkeypatch.setattr(
        partitioning, "MAX_TASK_ROWS", math.ceil(records_df.count() / 11)
    )
    values_df = sources.training_values(records_df)
    assert re.search(
        r"hashpartitioning\(player_id#\d+L, yearmonth#\d+, 11\)",
        get_final_plan(values_df),
    )
    distinct_aggs = [
        sort_array(collect_set(struct(name))) for name in PANEL_ROLES.features
    ]
    assert (
        values_df.agg(*distinct_aggs).first()
        == sources.training_set(records_df).agg(*distinct_aggs).first()
    )
