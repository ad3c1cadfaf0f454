"""Tests for column expressions and PDF pages. The malformed JSON and PDF fragments are synthetic."""

from __future__ import annotations

import re
import zlib
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lit

from clinicflow.functions import json_fields, numbers
from clinicflow.plans.billing.drafts import calculate_fee
from clinicflow.plans.bookings import events
from clinicflow.plans.bookings.metrics import compute_metrics_history
from tests.awkward_rows import BOOKING_MESSAGES, at, event
from tests.support import assert_results_equal, create_df, collect_sorted_rows


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(collect_sorted_rows(df.select("x", expression)))


def test_fee_is_derived_from_doctor_id_numeric_prefix(spark):
    expected = {
        **{"7": 120, "12abc": 170, " 3": 80, "3.9": 80, "+4": 90, "-2": 30, "-9": -40},
        **{
            "d1": 60,
            "0": 60,
            "": 60,
            None: 60,
            "1e3": 60,
            "0x": 60,
            "٣": 60,
            "- 2": 60,
        },
        **{
            "0x1A": 310,
            "\xa08": 130,
            "9999994": 99_999_990,
            "9999995": None,
            "9" * 400: None,
        },
    }
    assert evaluate_expression(spark, calculate_fee("x"), expected) == expected


def test_format_dollars_adds_thousands_separators_and_strips_trailing_zeros(spark):
    cases = {"1234.50": "$1,234.5", "0.00": "$0", "-40.00": "$-40", "0.05": "$0.05"}
    cases["123456789012345678.91"] = "$123,456,789,012,345,678.91"
    expected = {Decimal(amount): text for amount, text in cases.items()}
    assert (
        evaluate_expression(
            spark, numbers.format_dollars("x"), expected, "decimal(20,2)"
        )
        == expected
    )


def test_format_fixed_point_rounds_half_up(spark):
    expected = {0.25: "0.3", 0.35: "0.4", 1234.0: "1234.0", 1e21: "1" + "0" * 21 + ".0"}
    expected[-0.01] = "0.0"
    assert (
        evaluate_expression(
            spark, numbers.format_fixed_point("x", 1), expected, "double"
        )
        == expected
    )


def test_field_text_preserves_key_order_and_precision_and_rejects_malformed_json(spark):
    expected = {
        '{"a":"x\\n"}': "x\n",
        '{"a": {"z": 1, "b": [true, null]}}': '{"z":1,"b":[true,null]}',
        '{"a":41.0}': "41.0",
        f'{{"a":{"9" * 45}}}': "9" * 45,
        **dict.fromkeys(
            ['{"a":null}', '{"A":1}', '[{"a":1}]', "{'a':1}", '{"a":1,"a":1}']
        ),
        **dict.fromkeys(
            ['{"a":1} x', '{"a":1}]', '{"a":1},2', '{"a":1,}', '{"a":NaN}']
        ),
    }
    parsed = json_fields.with_parsed_json_object(
        create_df(spark, [(text,) for text in expected], "x string"), "x"
    )
    assert (
        dict(collect_sorted_rows(parsed.select("x", json_fields.text("a")))) == expected
    )


def test_field_names_cannot_inject_sql():
    with pytest.raises(ValueError):
        json_fields.text("a') OR (1=1")


def test_fast_path_decoding_matches_general_json_parsing(spark):
    messages = create_df(spark, BOOKING_MESSAGES, "booking_messages").filter(
        "payload != ''"
    )
    padded = messages.withColumn("payload", concat(lit(" "), "payload"))
    columns = [
        "msg_offset",
        "event_name",
        "appointment_id",
        "patient_id",
        "doctor_id",
        "slot_text",
    ]
    columns += ["shape", "missing_keys", "counted", "priced"]
    assert_results_equal(
        events.decode_messages(messages).select(columns),
        events.decode_messages(padded).select(columns),
    )


def test_hourly_rate_at_window_boundaries(spark):
    expected = [
        (0, 1, 1000.0),
        (1_000, 2, 2000.0),
        (3_600, 3, 3000.0),
        (1_800_000, 4, 8.0),
        (3_600_000, 5, 5.0),
        (3_600_001, 1, 1000.0),
        (5_400_001, 2, 4.0),
        (20_000_000, 1, 1000.0),
    ]
    messages = create_df(
        spark, [(ms, at(ms), event()) for ms, *_ in expected], "booking_messages"
    )
    history = compute_metrics_history(messages).select(
        "msg_offset", "window_count", "avg_per_hour"
    )
    assert collect_sorted_rows(history) == expected
