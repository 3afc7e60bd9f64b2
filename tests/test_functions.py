"""Example-based and property-based tests for column expressions."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom import Grid, Period
from clickloom.functions import clock, lists, money, text
from clickloom.sources.literals import create_literal_df
from clickloom.sources.schemas import get_schema_ddl
from clickloom.streaming.pageviews import rejection_reason
from tests.rows import at, results_page
from tests.support import to_arrow_table

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, dtype, values):
    df = create_literal_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_price_class_is_derived_from_cents(spark):
    class_by_price = {
        "10.99": "Sale",
        "10.49": "Sale",
        "-0.09": "Sale",
        "10.93": "Clearance",
        "10.83": "Super Clearance",
        "10.73": "Outlet",
        "10.90": "Regular",
        "99.00": "Regular",
    }
    prices = [*map(Decimal, class_by_price), None]
    expected = [*class_by_price.values(), "Regular"]
    assert (
        evaluate(spark, money.price_class("value"), "decimal(14,4)", prices) == expected
    )


def test_grid_position_is_null_for_out_of_range_slots(spark):
    slots = [0, 1, 3, 4, 30, 31]
    assert evaluate(spark, lists.grid_row("value"), "int", slots) == [
        None,
        1,
        1,
        2,
        10,
        None,
    ]
    assert evaluate(spark, lists.grid_column("value"), "int", slots) == [
        None,
        1,
        3,
        1,
        3,
        None,
    ]


def test_normalizes_search_term_case_and_whitespace_but_preserves_accents(spark):
    raw_terms = [" CAFÉ \t Press\n", " ", None]
    terms = evaluate(spark, text.normalize_search_term("value"), "string", raw_terms)
    assert terms == ["café press", "", None]


@hypothesis_settings
@given(
    st.lists(st.text("a;é🙂", max_size=8), min_size=60, max_size=60), st.integers(1, 4)
)
def test_field_returns_nth_delimited_value(spark, values, position):
    expected = [(value.split(";") + [""] * 4)[position - 1] for value in values]
    assert (
        evaluate(spark, text.field("value", ";", position), "string", values)
        == expected
    )


@hypothesis_settings
@given(st.lists(st.text("a,", max_size=8), min_size=60, max_size=60), st.integers(1, 4))
def test_list_entries_are_truncated_to_slot_count(spark, values, num_slots):
    expected = [value.split(",")[:num_slots] for value in values]
    assert (
        evaluate(spark, lists.list_entries("value", num_slots), "string", values)
        == expected
    )


FRAGMENTS_STRATEGY = st.sampled_from(
    [";100001", ";100001", ",", ";", "1", "x", "\n", ";١٠٠٠٠١"]
)


@hypothesis_settings
@given(
    st.lists(
        st.lists(FRAGMENTS_STRATEGY, max_size=5).map("".join), min_size=80, max_size=80
    )
)
def test_list_is_rejected_if_any_entry_lacks_a_product_id(spark, values):
    def is_valid(product_list):
        ids = [f"{entry};".split(";")[1] for entry in product_list.split(",")]
        return not product_list or all(
            re.fullmatch("[0-9]{6}", product) for product in ids
        )

    pages = to_arrow_table(
        "session_pageview", [results_page(at("10:00"), value) for value in values]
    )
    df = spark.createDataFrame(pages, get_schema_ddl("session_pageview")).selectExpr(
        "*", "null raw_line"
    )
    reasons = [row[0] for row in df.select(rejection_reason()).collect()]
    assert reasons == [None if is_valid(value) else "bad_list" for value in values]


def test_time_functions_ignore_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        (datetime(2020, 3, 8, 1, 30), datetime(2020, 3, 8, 3, 30, 0, 500_000))
    ]
    df = create_literal_df(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")
    hours = clock.time_block("b", clock.HOUR) - clock.time_block("a", clock.HOUR)
    assert tuple(df.select(clock.seconds_between("a", "b"), hours).first()) == (
        7200.5,
        2,
    )


def test_settings_reject_invalid_values():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2020, 1, 2), date(2020, 1, 1))
    with pytest.raises(ValueError, match="at least one slot"):
        Grid(slots=0)
