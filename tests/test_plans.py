"""Tests for physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest

from clinicflow.catalog import named_queries
from tests.support import get_query_plan, supplied


@pytest.fixture
def plan(harsh_spark):
    return lambda name: get_query_plan(
        named_queries()[name](harsh_spark, supplied("sf0.01"))
    )


def test_dashboard_prunes_all_columns_except_amount(plan):
    read_schemas = sorted(
        re.findall(r"ReadSchema: struct<(.*)>", plan("dashboard_summary"))
    )
    assert read_schemas == ["", "", "amount:decimal(10,2)"]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("patient_lookup", "EqualTo(route,GET /patients/:id)"),
        ("login_account_lookup", "EqualTo(route,POST /login)"),
        ("upcoming_appointments", "GreaterThanOrEqual(slot_time,2024-07-01T00:00)"),
        ("receivables_aging", "In(status, [OVERDUE,PENDING])"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize(
    "name",
    ["booking_message_triage", "invoice_drafts", "patient_directory", "patient_search"],
)
def test_narrow_queries_parse_json_once_and_do_not_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson") == 1
    assert "Exchange" not in plan_text


def test_log_text_is_shuffled_once(plan):
    assert len(re.findall(r"Exchange hashpartitioning", plan("log_entries_parse"))) == 1


def test_global_ordering_partitions_window_by_block(plan):
    assert re.search(
        r"row_number\(\) windowspecdefinition\(_block", plan("invoice_listing")
    )


def test_ranking_applies_partial_top_k_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("popular_doctors"))
