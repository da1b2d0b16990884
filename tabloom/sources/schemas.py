"""DDL schemas for the input tables."""

_APPLICATION = """
    contract_type string, income_type string, education string, occupation string, employer_type string,
    owns_car string, car_age double, flag_mobile int, cnt_children int, cnt_fam_members double,
    days_birth int, days_employed int, amt_income_total double, amt_credit double, amt_annuity double,
    ext_source_1 double, ext_source_2 double, ext_source_3 double"""

_PASSENGER = """
    pclass int, full_name string, sex string, age double, sib_sp int, parch int, fare double,
    cabin string, embarked string"""

TABLE_SCHEMAS = {
    "daily_feed": "feed_date int, next_day_player_engagement string, rosters string",
    "players": """
        player_id bigint, birth_city string, birth_state_province string, birth_country string,
        height_inches int, weight int, primary_position_code string, primary_position_name string,
        player_for_test_set_and_future_preds boolean""",
    "forecast_requests": "date_player_id string, request_date int, target1 int, target2 int, target3 int, target4 int",
    "application_train": f"sk_id_curr bigint, target int, {_APPLICATION}",
    "application_test": f"sk_id_curr bigint, {_APPLICATION}",
    "pos_balance": """
        sk_id_curr bigint, sk_id_prev bigint, months_balance int, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int""",
    "passenger_train": f"passenger_id bigint, survived int, {_PASSENGER}",
    "passenger_test": f"passenger_id bigint, {_PASSENGER}",
    "listings": """
        listing_id bigint, property_kind string, area_class string, municipality_code int, prefecture string,
        municipality string, district string, station_name string, station_minutes string, layout string,
        area_m2 string, land_shape string, frontage double, built_year string, structure string,
        current_use string, future_use string, city_plan string, coverage_ratio double, floor_area_ratio double,
        trade_period string, renovation string, trade_notes string, price_log double""",
    "model_scores": "score_id bigint, truth int, pred1 double, pred2 double, pred3 double",
    "purchases": "purchase_id bigint, buyer_id bigint, purchase_date date, money bigint",
    "weather_log": """
        reading_id bigint, observed_at timestamp_ntz, weather string, temperature double, flag_rain int,
        remark string""",
}
