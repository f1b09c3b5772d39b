import datetime
import math
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cliptally.functions import times
from cliptally.functions.numbers import json_number, rounded_ratio
from tests.builders import timestamp_at, make_df


def evaluate(spark, expression, inputs, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in inputs], x=data_type)
        .select(expression)
        .collect()
    ]


def test_parse_wall_time_accepts_valid_formats_and_ignores_offsets(spark):
    expected = {
        "2024-01-02": timestamp_at(2),
        "  2024-01-02 03:04:05 ": timestamp_at(2, "03:04:05"),
        "2024-01-02T03:04:05Z": timestamp_at(2, "03:04:05"),
        "2024-01-02T03:04:05+03:00": timestamp_at(2, "03:04:05"),
        "2024-01-02T03:04:05.25-0800": timestamp_at(2, "03:04:05.250"),
        "2024-01-02 03:04:05.000001": timestamp_at(2, "03:04:05.000001"),
        "2024-03-10 02:30:00": datetime.datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate(spark, times.parse_wall_time("x"), expected) == list(
        expected.values()
    )


def test_parse_wall_time_returns_null_for_invalid_input(spark):
    # Synthetic malformed timestamps.
    malformed = [
        "3 days ago",
        "2024",
        "2024-1-2",
        "2024-02-30",
        "0000-01-01",
        "\t2024-01-02",
    ]
    bad_date_suffixes = [
        f"2024-01-02{suffix}"
        for suffix in ("Z", "T", "\n", " 03:04", " 24:00:00", " 23:59:60", "  03:04:05")
    ]
    bad_time_suffixes = [
        f"2024-01-02 03:04:05{suffix}" for suffix in (".", ".1234567", "+03", " Z")
    ]
    inputs = [None, "", *malformed, *bad_date_suffixes, *bad_time_suffixes]
    assert evaluate(spark, times.parse_wall_time("x"), inputs) == [None] * len(inputs)


def test_strict_parsing_raises_on_malformed_input_but_allows_blanks(spark):
    strict_expr = times.parse_wall_time("x", strict=True)
    assert evaluate(spark, strict_expr, [None, "  ", "2024-01-02"]) == [
        None,
        None,
        timestamp_at(2),
    ]
    with pytest.raises(SparkRuntimeException, match="Invalid time text: soon"):
        evaluate(spark, strict_expr, ["soon"])


def test_time_functions_across_dst_transitions_and_epoch(spark):
    start_times = [
        datetime.datetime(2024, 11, 2, 22),
        datetime.datetime(2025, 3, 8, 22),
        datetime.datetime(1969, 12, 31, 20),
    ]
    microsecond = datetime.timedelta(microseconds=1)
    step = datetime.timedelta(minutes=30)
    timestamps = [
        start + n * step - offset * microsecond
        for start in start_times
        for n in range(30)
        for offset in (0, 1)
    ]
    functions = [
        times.local_time,
        times.epoch_micros,
        times.hour_start,
        times.next_midnight_date,
    ]
    struct_expr = F.struct(*(function("x") for function in functions))
    assert [
        tuple(row) for row in evaluate(spark, struct_expr, timestamps, "timestamp_ntz")
    ] == [
        (
            ts.replace(tzinfo=datetime.UTC)
            .astimezone(ZoneInfo(times.REPORTING_ZONE))
            .replace(tzinfo=None),
            (ts - datetime.datetime(1970, 1, 1)) // microsecond,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() + datetime.timedelta(days=ts.time() > datetime.time()),
        )
        for ts in timestamps
    ]


@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(-(10**9), 10**9)),
        min_size=20,
    )
)
@example(
    [(750_499_999, 10_000_000), (7505, 100), (-7505, 100), (7505, -100), (1, 0), (0, 3)]
)
def test_rounded_ratio_rounds_once_half_away_from_zero(spark, pairs):
    def compute_expected_ratio(numerator, denominator):
        exact = Fraction(numerator, denominator)
        return Decimal(math.floor(abs(exact) * 10 + Fraction(1, 2))) / (
            10 if exact >= 0 else -10
        )

    ratios_df = make_df(spark, pairs, n="bigint", d="bigint").select(
        rounded_ratio("n", "d"), rounded_ratio(F.col("n").cast("decimal(38,6)"), "d")
    )
    assert [tuple(row) for row in ratios_df.collect()] == [
        (compute_expected_ratio(n, d) if d else None,) * 2 for n, d in pairs
    ]


def test_json_number_extracts_top_level_values_without_precision_loss(spark):
    expected = {
        '{"end": 42.549999999999999999}': Decimal("42.549999999999999999"),
        '{"end": "-1.5"}': Decimal("-1.5"),
        '{"cue": {"end": 1}, "end": 1e2}': Decimal(100),
        '{"cue": {"end": 1}}': None,
        '{"end": "1:05"}': None,
        '{"end": "1,5"}': None,
        '{"end": true}': None,
        '[{"end": 1}]': None,
        '{"end": 1': None,
        '{"end": 1, "cue": ': None,
        "{'end': 1}": None,
        '{"end": 1, "end": 2}': Decimal(2),
    }
    assert evaluate(spark, json_number("x", "end"), expected) == list(expected.values())
    duplicate_key_docs = [
        document.replace("{", '{"other": {"a": 1, "a": 2}, ', 1)
        for document in expected
    ]
    assert evaluate(spark, json_number("x", "end"), duplicate_key_docs) == list(
        expected.values()
    )
