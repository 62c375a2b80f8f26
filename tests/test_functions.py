import csv
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, parse_timestamp, make_message, make_payload, table
from tripmart.functions import numbers, parsing, times
from tripmart.operators.messages import parse_messages
from tripmart.schemas import TAXI_ZONES, TRIP_MESSAGES
from tripmart.sources.inputs import create_dataframe


@pytest.fixture
def x(spark):
    return F.col("x")


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="double"):
        df = create_dataframe(spark, [(value,) for value in values], {"x": data_type})
        return [value for (value,) in df.select(expression).collect()]

    return evaluate_expression


def test_round_half_even_scales_before_rounding(evaluate, x):
    assert evaluate(numbers.round_half_even(x, 2), [0.125, 1.015, 1.245, -0.135]) == [
        0.12,
        1.01,
        1.25,
        -0.14,
    ]


def test_exact_sum_avoids_floating_point_error(spark, x):
    amounts_df = spark.range(100_000, numPartitions=7).select(F.lit(0.1).alias("x"))
    float_total, exact_total = amounts_df.agg(F.sum(x), numbers.exact_sum(x)).first()
    assert exact_total == 10_000.0 != float_total


def test_exact_sum_keeps_fractional_cents_and_returns_null_for_all_null_group(spark, x):
    amounts_df = create_dataframe(
        spark,
        [("a", 0.004), ("a", 0.004), ("b", None)],
        {"key": "string", "x": "double"},
    )
    assert dict(amounts_df.groupBy("key").agg(numbers.exact_sum(x)).collect()) == {
        "a": 0.008,
        "b": None,
    }


def test_bin_number_lower_bound_is_inclusive(evaluate, x):
    values = [-0.01, 0.0, 4.99, 5.0, 99.99, 100.0, 1e300, None]
    assert evaluate(numbers.bin_number(x, 5.0, 20), values) == [
        0,
        1,
        1,
        2,
        20,
        21,
        21,
        None,
    ]


def test_exceeds_tolerance_is_false_at_boundary(evaluate, x):
    exceeds = numbers.exceeds_tolerance(x, F.lit(10**18), 5)
    assert evaluate(
        exceeds, [105 * 10**16, 105 * 10**16 + 1, 95 * 10**16], "bigint"
    ) == [False, True, False]


def test_to_plain_string_omits_exponent_and_trailing_zeros(evaluate, x):
    assert evaluate(numbers.to_plain_string(x), [99.0, 1.5, 1e7, 1e-5, -0.0]) == [
        "99",
        "1.5",
        "10000000",
        "0.00001",
        "0",
    ]


def test_nan_becomes_null(evaluate, x):
    assert evaluate(numbers.nan_to_null(x), [NAN, 1.0, None]) == [None, 1.0, None]


def test_time_functions_ignore_session_timezone_dst(evaluate, x):
    timestamps = [
        parse_timestamp("2023-03-12 02:30:45"),
        parse_timestamp("2023-11-05 01:59:59.999999"),
        parse_timestamp("1969-12-31 23:59:30"),
    ]
    timestamps += [
        parse_timestamp("1969-12-31 23:59:59.5"),
        parse_timestamp("1970-01-01 00:00:00"),
    ]
    assert evaluate(times.truncate_to_hour(x), timestamps, "timestamp_ntz") == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate(times.minute_index(x), timestamps, "timestamp_ntz") == [
        (ts - datetime.min) // timedelta(minutes=1) for ts in timestamps
    ]


def test_day_and_month_names_handle_date_skipped_by_session_timezone(
    evaluate, x, setting
):
    setting("spark.sql.session.timeZone", "Pacific/Kiritimati")
    names = F.concat_ws(" in ", times.day_name(x), times.month_name(x))
    assert evaluate(names, [date(1994, 12, 31)], "date") == ["Saturday in December"]


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    aware_ts = datetime(2023, 3, 12, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    df = spark.range(1).select(
        F.timestamp_seconds(F.lit(int(aware_ts.timestamp()))).alias("x")
    )
    converted = df.select(
        times.to_utc_ntz("x"), times.timestamp_literal(aware_ts)
    ).first()
    assert tuple(converted) == (parse_timestamp("2023-03-12 02:30:00"),) * 2


def test_in_dates_matches_listed_dates_and_accepts_empty_list(evaluate):
    dates = [date(2023, 1, 1), date(9, 1, 1)]
    assert evaluate(times.in_dates("x", dates[1:]), dates, "date") == [False, True]
    assert evaluate(times.in_dates("x", []), dates, "date") == [False, False]


def test_explode_date_range_rejects_reversed_range(spark):
    with pytest.raises(ValueError, match="empty"):
        times.explode_date_range(date(2023, 1, 2), date(2023, 1, 1))


def test_strict_timestamp_parses_only_valid_timestamps_in_feed_format(evaluate, x):
    values = [
        "2023-01-15 10:00:00",
        "2023-02-30 10:00:00",
        "2023-01-15",
        " 2023-01-15 10:00:00",
        "2023-1-5 1:00:00",
    ]
    assert evaluate(parsing.strict_timestamp(x), values, "string") == [
        parse_timestamp("10:00:00"),
        None,
        None,
        None,
        None,
    ]


def test_csv_records_round_trip(evaluate, x):
    records = [
        ("1", 'say "hi", twice', " pad ", "back\\"),
        ("#2", "N/A", "null", "é" * 50_000),
        ("3", '"', ",", "'"),
    ]
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        parsed = parsing.parse_csv_record(x, dict.fromkeys(TAXI_ZONES, "string"))
        assert [
            tuple(record)
            for record in evaluate(parsed, buffer.getvalue().splitlines(), "string")
        ] == records


def test_malformed_csv_lines_parse_to_null(evaluate, x):
    # Deliberately malformed: too few fields, too many fields, an unclosed quote, and text after a closing quote.
    lines = ["1,a,b", "1,a,b,c,d", '1,"a,b,c', '1,"a"x,b,c']
    assert (
        evaluate(
            parsing.parse_csv_record(x, dict.fromkeys(TAXI_ZONES, "string")),
            lines,
            "string",
        )
        == [None] * 4
    )


def test_payload_must_be_single_json_object(spark):
    # Synthetic payloads; only the first two are valid.
    payloads = [
        make_payload(),
        "{}",
        None,
        "",
        "7",
        f"[{make_payload()}]",
        make_payload()[:-1],
        make_payload() + "}",
        make_payload() * 2,
    ]
    messages_df = table(
        spark,
        TRIP_MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    assert [row.readable for row in parse_messages(messages_df).collect()] == [
        True,
        True,
    ] + [False] * 7


def test_type_mismatch_nulls_only_affected_fields(spark):
    payload = make_payload(
        event_id=7,
        vendor_id="1",
        passenger_count=1.5,
        fare_amount=[20],
        meter={"total_amount": 0},
    )
    parsed = parse_messages(
        table(spark, TRIP_MESSAGES, [make_message(0, payload)])
    ).first()
    assert (
        parsed.event_id,
        parsed.vendor_id,
        parsed.passenger_count,
        parsed.fare_amount,
    ) == (None,) * 4
    assert (parsed.readable, parsed.total_amount, parsed.pickup_datetime) == (
        True,
        25.0,
        parse_timestamp("10:00:00"),
    )
