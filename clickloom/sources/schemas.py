"""Required schemas and schema validation for the input tables."""

from pyspark.sql import DataFrame

MONEY = "decimal(12,2)"

SLOT_FLAGS = (
    "first_slot_first_row_flag",
    "second_slot_first_row_flag",
    "third_slot_first_row_flag",
    "fourth_slot_second_row_flag",
    "fifth_slot_second_row_flag",
    "sixth_slot_second_row_flag",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "session_pageview": {
        "session_key": "bigint",
        "visitor_key": "bigint",
        "clickstream_visit_page_num": "int",
        "page_name": "string",
        "page_name_key": "bigint",
        "page_template": "string",
        "page_url": "string",
        "previous_page_name": "string",
        "previous_page_name_key": "bigint",
        "search_page_num": "int",
        "product": "string",
        "product_list": "string",
        "session_start_date_key": "bigint",
        "session_pageview_date_key": "bigint",
        "session_pageview_date": "date",
        "session_pageview_datetime": "timestamp_ntz",
        "load_date": "date",
    },
    "session_search": {
        "session_key": "bigint",
        "visitor_key": "bigint",
        "clickstream_visit_page_num": "int",
        "session_search_date_key": "bigint",
        "session_search_date": "date",
        "page_name": "string",
        "page_name_key": "bigint",
        "page_template": "string",
        "page_url": "string",
        "search_page_num": "int",
        "navigation_search_term": "string",
        "user_search_term": "string",
        "navigation_category_type": "string",
        "search_refinement_type": "string",
        "search_sort_type": "string",
        "device_type": "string",
        "breadcrumb": "string",
        "user_search_results_returned_count": "int",
        "load_date": "date",
    },
    "session_customer": {
        "session_key": "bigint",
        "visitor_key": "bigint",
        "customer_key": "bigint",
        "session_start_date_key": "bigint",
        "session_start_date": "date",
        "exit_page_key": "bigint",
        "session_bot_flag": "int",
        "load_datetime": "timestamp_ntz",
    },
    "hit_data": {
        "hit_id": "bigint",
        "visitor_id": "string",
        "visitor_key": "bigint",
        "date_time": "timestamp_ntz",
        "date_key": "bigint",
        "post_evar43": "string",
        "exclude_hit": "int",
        "hit_source": "int",
        "link_click_name": "string",
        "product_list": "string",
    },
    "checkout_lines": {
        "session_key": "bigint",
        "visitor_key": "bigint",
        "order_id": "bigint",
        "order_date_key": "bigint",
        "order_datetime": "timestamp_ntz",
        "product": "string",
        "sku": "string",
        "enterprise_demand_net_amt": MONEY,
        "customer_demand_cogs_amt": MONEY,
        "customer_demand_line_qty": "int",
    },
    "result_diffs": {
        "session_search_date": "date",
        "page_url": "string",
        "page_template": "string",
        "search_term": "string",
        "breadcrumb": "string",
        "search_results_count": "int",
        "same_top_rows_flag": "int",
        **dict.fromkeys(SLOT_FLAGS, "int"),
    },
    "sku_price": {
        "sku": "string",
        "product": "string",
        "sku_status_desc": "string",
        "current_corp_price": MONEY,
        "eff_start_datetime": "timestamp_ntz",
        "eff_end_datetime": "timestamp_ntz",
    },
    "fiscal_calendar": {
        "date_key": "bigint",
        "fiscal_year": "int",
        "fiscal_month": "int",
        "fiscal_week": "int",
    },
    "sku_review": {
        "sku_review_id": "bigint",
        "product": "string",
        "sku": "string",
        "review_title": "string",
        "review_text": "string",
        "review_pre_class_additional_info_text": "string",
        "review_class_change_suggestion_text": "string",
        "review_rating_nbr": "int",
        "product_recommended_flag": "int",
        "review_class_instructor_feedback_text": "string",
        "review_deep_linked_url": "string",
        "moderation_status_desc": "string",
    },
    "review_answers": {
        "sku_review_id": "bigint",
        "sku": "string",
        "feature_id": "string",
        "rating": "int",
        "rating_range": "int",
        "low_range_desc": "string",
        "high_range_desc": "string",
        "sku_review_tag_dimension_id": "string",
        "tag_text": "string",
    },
    "course_sessions": {
        "sku": "string",
        "sku_name": "string",
        "product_name": "string",
        "start_date_key": "bigint",
        "start_datetime": "timestamp_ntz",
        "statusid": "int",
        "program_name": "string",
        "program_type_code": "string",
        "program_type_desc": "string",
        "sponsor_store_id": "bigint",
        "storenbr": "int",
        "sponsor_store_name": "string",
        "meeting_location_id": "bigint",
        "meeting_location_name": "string",
        "market_id": "bigint",
        "market_name": "string",
        "marketsizeid": "int",
        "district_id": "bigint",
        "district_name": "string",
    },
    "registrations": {
        "registrationid": "bigint",
        "coursesessionid": "string",
        "registrationtransactionid": "bigint",
        "seatstatusid": "int",
        "transaction_statusid": "int",
    },
}

# Lossless upcasts. Spark infers a date key in a partition directory name as an int.
_UPCASTABLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
}


class SchemaError(ValueError):
    """Raised when a required column of an input table is missing or has the wrong type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and upcast the declared columns, or raise with all mismatches. Reads no data."""
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    errors, select_exprs = [], []
    for column, expected_type in SCHEMAS[table].items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column] == expected_type:
            select_exprs.append(column)
        elif actual_types[column] in _UPCASTABLE_TYPES.get(expected_type, ()):
            select_exprs.append(f"cast({column} as {expected_type}) as {column}")
        else:
            errors.append(f"{column} is {actual_types[column]}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if select_exprs == df.columns else df.selectExpr(*select_exprs)
