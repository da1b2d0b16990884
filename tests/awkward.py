"""Edge-case versions of the smallest sample tables, with extra nulls, duplicates, hot keys and malformed text.

All added rows are synthetic.
"""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tabloom.sources.schemas import TABLE_SCHEMAS
from tests.support import write_input

NON_NULL_COLUMNS = """feed_date player_id date_player_id request_date target1 target2 target3 target4 sk_id_curr sk_id_prev
    target passenger_id survived listing_id score_id truth purchase_id purchase_date reading_id observed_at""".split()

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "None",
    "unknown",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "Ünï",
    "𠮷田",
]


def engagement_cell(player_id: int, date: str, *values: float | None) -> str:
    """Build a JSON feed cell with one engagement record per value for the given player and date."""
    return json.dumps(
        [
            {"engagementMetricsDate": date, "playerId": player_id, "target1": value}
            for value in values
        ]
    )


def roster_cell(player_id: int, date: str, *teams: int | None) -> str:
    """Build a JSON feed cell with one roster record per team for the given player and date."""
    return json.dumps(
        [
            {"gameDate": date, "playerId": player_id, "teamId": team, "status": "é"}
            for team in teams
        ]
    )


def _extra_feed() -> list[dict]:
    valid = engagement_cell(7, "2021-05-03", 1.5, None, 4)
    malformed = [
        valid[:-1],
        valid[1:-1],
        valid + valid,
        valid + " trailing",
        valid.replace('"', "'"),
        "null",
        " ",
    ]
    malformed.append(valid + ',"rosters":[]')
    invalid_dates = [
        engagement_cell(7, date, 2.0)
        for date in ("2021-02-29", "2021-5-3", "2021-05-03 ", "2021-05-03\n")
    ]
    cells = [
        f"\n {valid}\r\n",
        engagement_cell(7, "2020-12-01", 250.0),
        *malformed,
        *invalid_dates,
    ]
    feed = [
        {"feed_date": 20210502, "next_day_player_engagement": cell} for cell in cells
    ]
    feed.append(
        {"feed_date": 20210801, "rosters": roster_cell(7, "2021-08-01", None, 12, 3)}
    )
    feed.append({"feed_date": 20210805, "rosters": roster_cell(7, "2021-08-01", 1)})
    feed.append(
        {"feed_date": 20210805, "rosters": roster_cell(7, "2021-05-02", 9, None, 4)}
    )
    return feed


def _extra_requests() -> list[dict]:
    keys = [
        "20210802_7",
        "20210803_007",
        "20210802_" + "9" * 19,
        "20210231_7",
        "20210802_7\n",
        "20210802_",
        "７_7",
        "",
    ]
    requests = [(key, 20210801) for key in keys] + [
        ("20210804_7", 20211301),
        ("20210805_7", 2021081),
    ]
    targets = {f"target{i}": 0 for i in range(1, 5)}
    return [
        {"date_player_id": key, "request_date": date, **targets}
        for key, date in requests
    ]


def _rows_with_negative_ids(id_col: str, **columns: list) -> list[dict]:
    return [
        {id_col: -i, **dict(zip(columns, values))}
        for i, values in enumerate(zip(*columns.values()), 1)
    ]


EXTRA_ROWS = {
    "daily_feed": _extra_feed(),
    "forecast_requests": _extra_requests(),
    "application_train": _rows_with_negative_ids(
        "sk_id_curr",
        target=[0, 1] * 5,
        occupation=EDGE_CASE_STRINGS,
        days_birth=[0] * 10,
    ),
    "application_test": _rows_with_negative_ids(
        "sk_id_curr", occupation=[*EDGE_CASE_STRINGS, "only in test"]
    ),
    "pos_balance": [{"sk_id_curr": 100002, "sk_id_prev": 5, "sk_dpd": 127}] * 1500,
    "passenger_train": _rows_with_negative_ids(
        "passenger_id",
        survived=[0, 1] * 5,
        cabin=EDGE_CASE_STRINGS,
        embarked=EDGE_CASE_STRINGS,
        age=[-0.0, 10, 50, 99.9, 100] * 2,
    ),
    "passenger_test": _rows_with_negative_ids(
        "passenger_id", cabin=[*EDGE_CASE_STRINGS, "Z1"], fare=[1e9, -1e9] * 6
    ),
    "listings": _rows_with_negative_ids(
        "listing_id",
        station_minutes=["7.5", "7.", " 7", "７", "7\n", "1e3"],
        built_year=[
            "令和元年",
            "平成100年",
            "平成１年",
            "戦前 ",
            "昭和05年",
            "平成10年\n",
        ],
        trade_period=[
            "2019年第4四半期",
            "2019年第５四半期",
            "219年第１四半期",
            "2019年第４四半期",
            "",
            "2019年第１四半期\n",
        ],
    ),
    "model_scores": _rows_with_negative_ids(
        "score_id",
        truth=[0, 1] * 120,
        pred1=[0.5] * 240,
        pred2=[0.0, -0.0] * 120,
        pred3=[0.5] * 240,
    ),
    "purchases": [
        {
            "purchase_id": -1,
            "buyer_id": 1,
            "purchase_date": datetime.date(2020, 1, 1),
            "money": 3,
        }
    ]
    * 400,
    "weather_log": _rows_with_negative_ids(
        "reading_id",
        observed_at=[datetime.datetime(2020, 3, 8, 2, 30, 0, 123456)] * 200,
        flag_rain=[1, None] * 100,
        remark=[*EDGE_CASE_STRINGS, "時々ｻｰﾊﾞとサーバー・ＧＰＳ12３", "、。"] * 17,
    ),
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> str:
    """Copy every table, injecting random nulls and NaNs and adding the edge-case rows."""
    rng = random.Random(1)

    def inject_missing_values(record: dict) -> dict:
        missing_cols = [
            name
            for name in record
            if name not in NON_NULL_COLUMNS and rng.random() < 0.04
        ]
        return record | {
            name: math.nan if isinstance(record[name], float) else None
            for name in missing_cols
        }

    for name in TABLE_SCHEMAS:
        records = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        # Rows that share a purchase ID must remain exact duplicates.
        records = (
            records
            if name == "purchases"
            else list(map(inject_missing_values, records))
        )
        records += EXTRA_ROWS.get(name, [])
        rng.shuffle(records)
        write_input(output_dir, name, records)
    return str(output_dir)
