"""Tests for the foreign key audit's reported counts and number of table scans."""

import pytest

from clickloom.operators.quality import audit_foreign_keys
from clickloom.plans.maintenance import input_link_audit
from clickloom.sources.literals import create_literal_df
from tests.support import get_executed_plan, collect_sorted_rows


def test_foreign_keys_sharing_tables_and_values_are_audited_separately(spark):
    staff_rows = [(1, None, "x"), (2, 1, "y"), (3, 9, "y"), (4, 9, None)]
    tables = {
        "staff": create_literal_df(
            spark, staff_rows, "id long, boss long, team string"
        ),
        "desks": create_literal_df(
            spark, [(9, "y"), (9, "y"), (9, None)], "owner long, room string"
        ),
        "guests": create_literal_df(spark, [], "host long"),
    }
    foreign_keys = {
        "boss": ("staff", "staff", {"boss": "id"}),
        "desk": ("staff", "desks", {"boss": "owner", "team": "room"}),
        "host": ("guests", "guests", {"host": "host"}),
    }
    expected = [("boss", 4, 1, 2, 1), ("desk", 4, 2, 1, 1), ("host", 0, 0, 0, 0)]
    assert collect_sorted_rows(audit_foreign_keys(tables, foreign_keys)) == expected
    with pytest.raises(TypeError, match="differ in type"):
        audit_foreign_keys(tables, {"wrong": ("staff", "desks", {"id": "room"})})


def test_each_input_table_is_scanned_once(spark, messy_dir):
    assert get_executed_plan(input_link_audit(spark, messy_dir)).count("FileScan") == 10
