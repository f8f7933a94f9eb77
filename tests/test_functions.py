"""Edge case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tripstrata.functions import documents, parsing, text, times


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to strings and returns {input: result}."""

    def apply(column_fn, inputs) -> dict:
        df = spark.createDataFrame([(value,) for value in inputs], "text string")
        return dict(
            collect_rows(df.select("text", column_fn(col("text")).alias("result")))
        )

    return apply


def test_parse_bigint(evaluate):
    expected = {"2": 2, "-2.00": -2, "+2e1": 20, "9007199254740993.0": 2**53 + 1}
    expected |= dict.fromkeys(
        ["1.5", "", "1,000", "2L", "9223372036854775808", "1e999", "٢"]
    )
    expected |= {"1500e-2": 15, "-.0e" + "9" * 30: 0, "0." + "0" * 50 + "7e00051": 7}
    expected |= dict.fromkeys(
        ["1e-30", "2.0000000000000000001", "1e" + "9" * 30, "9.3e18"]
    )
    assert evaluate(parsing.parse_bigint, expected) == expected


def test_parse_double(evaluate):
    expected = {"1.5": 1.5, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01, "1e00001": 10.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1.5d", "0x1p3", "1\n", ".", "-"]
    )
    assert evaluate(parsing.parse_double, expected) == expected


def test_parse_clock_time(evaluate):
    expected = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    expected |= dict.fromkeys(
        ["2023-02-29 00:00:00", "0000-01-01 00:00:00", "2024-02-29"]
    )
    expected |= dict.fromkeys(["2024-02-29 23:59:59.5", "2024-02-29 23:59:59Z", "now"])
    assert evaluate(parsing.parse_clock_time, expected) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(evaluate, quoting):
    rng, expected = random.Random(0), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('aé," $\\', k=rng.randrange(4))) for _ in range(3)
        ]
        line = io.StringIO()
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        expected[line.getvalue()] = fields
    assert evaluate(parsing.csv_fields, expected) == expected
    assert set(evaluate(parsing.csv_field_count, expected).values()) == {3}
    assert not any(evaluate(parsing.has_unclosed_quote, expected).values())


def test_json_fields_require_matching_type_and_valid_document(spark, configure):
    configure("spark.sql.variant.allowDuplicateKeys", False)
    all_null = (None, None, None)
    expected = {
        ' {"a": {"b": 7}}\n': (None, 7, 7.0),
        '{"a": {"b": 7.0}}': (None, None, 7.0),
        '{"a": {"b": 1e-2}}': (None, None, 0.01),
        '{"a": {"b": "7"}}': ("7", None, None),
        '{"a": {"b": true}}': all_null,
        '{"a": {"b": [7]}}': all_null,
        '{"a.b": 7}': all_null,
        '{"A": {"b": 7}}': all_null,
        '{"a": {"b": 7}': all_null,
        '{"a": {"b": 7}} more': all_null,
        '{"a": {"b": 7}}]': all_null,
        '{"a": {"b": 7}}, null': all_null,
        '{"a": {"b": 7}},{"end_of_text":0}': all_null,
        '{"a": {"b": 7}, "c": 1, "c": 2}': (None, 7, 7.0),
        "{'a': {'b': 7}}": all_null,
    }
    getters = (documents.text_at, documents.integer_at, documents.number_at)
    json_df = spark.createDataFrame(list(zip(expected)), ["text"])
    parsed_df = documents.with_json_fields(
        json_df, "text", **{getter.__name__: getter("a.b") for getter in getters}
    )
    assert {row[0]: row[1:] for row in collect_rows(parsed_df)} == expected


def test_statement_shape_normalizes_sql(evaluate):
    expected = {
        "SELECT a1\n FROM t_2 WHERE x IN (1, 2.5 ,'it''s') ": "select a1 from t_2 where x in (?)",
        "SET v = 'open 12": "set v = 'open ?",
        "VALUES (" + "'x', 1, " * 50_000 + "2)": "values (?)",
    }
    assert evaluate(text.statement_shape, expected) == expected


def test_get_label_value(evaluate):
    expected = {'le="1"': "1", 'a="x,le=\\"2\\"",le=""': "", 'role="x"': None, "": None}
    assert (
        evaluate(lambda labels: text.get_label_value(labels, "le"), expected)
        == expected
    )


def test_only_asterisk_is_a_wildcard(evaluate):
    expected = {
        "a_%.": True,
        "a_%.\n8": True,
        "ab%.": False,
        "A_%.": False,
        "xa_%.": False,
    }
    assert (
        evaluate(lambda name: text.matches_wildcard(name, "a_%.*"), expected)
        == expected
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    dst_gap_time = times.timestamp_ntz_literal("2024-03-10 02:30:00.25")
    result_df = spark.range(1).select(
        times.ntz_to_utc_timestamp(dst_gap_time),
        times.window_start(times.timestamp_ntz_literal("1969-12-31 23:59:59"), 3600),
        times.seconds_between(
            times.timestamp_ntz_literal("2024-03-10"),
            dst_gap_time + times.seconds(3600),
        ),
        times.format_compact_timestamp(dst_gap_time),
    )
    utc_time = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    hour_start = datetime(1969, 12, 31, 23)
    assert collect_rows(result_df) == [
        (utc_time, hour_start, 12_600.25, "20240310_023000")
    ]
