"""Test column expressions and record parsing. The malformed JSON is synthetic test data."""

from datetime import UTC, date, datetime
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F

from askmill.functions.numbers import descending_by_ratio
from askmill.functions.time import utc_day, utc_hour
from askmill.operators.records import conform_to_schema, parse_records
from tests.support import (
    create_arrow_table,
    create_bigint_df,
    collect_sorted_rows,
    override_settings,
)


def parse(spark, payloads, *columns):
    rows = [(seq, None, "departments", payload) for seq, payload in enumerate(payloads)]
    parsed_df = parse_records(
        spark.createDataFrame(create_arrow_table("raw_records", rows))
    )
    return [row[1:] for row in collect_sorted_rows(parsed_df.select("seq", *columns))]


def test_payload_must_be_a_single_valid_json_object(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '"name"',
        '[{"name": "a"}]',
        '{"name": "a"',
        '{"name": "a",}',
        '{"name": "a"} and more',
        '{"name": "a"}]',
        '{"name": "a"}, {"name": "b"}',
        '{"name": "a"}, {"_seal": "0"}]',
        "{'name': 'a'}",
        '{name: "a"}',
        '{"name": "line\nbreak"}',
        '{"name": "a", "other": NaN}',
        '{"name": "a", "id": 007}',
    ]
    assert parse(spark, invalid_payloads, "status", "name") == [
        ("unreadable", None)
    ] * len(invalid_payloads)


def test_integer_parsing_requires_ascii_digits_in_int64_range(spark):
    expected = {
        "7": 7,
        '"-007"': -7,
        str(2**63 - 1): 2**63 - 1,
        f'"{-(2**63)}"': -(2**63),
        **dict.fromkeys([str(2**63), "9" * 2000, "7.0", "7e0", "true", "[7]", "null"]),
        **dict.fromkeys(['""', '" 7"', '"7\\n"', '"+7"', '"\\u0667"']),
    }
    payloads = [f'{{"id": {value}, "name": "a"}}' for value in expected]
    assert parse(spark, payloads, "status", "id") == [
        ("valid", value) for value in expected.values()
    ]


def test_fields_are_read_only_from_exact_top_level_keys(spark):
    expected = {
        ' {"name": " a\\t\\u00e9\\ud83d\\ude00 "}\n': ("valid", " a\té\U0001f600 "),
        '{"name": ""}': ("valid", ""),
        '{"name": 12}': ("valid", "12"),
        '{"name": "a", "name": "a"}': ("valid", "a"),
        '{"name": null}': ("missing_value", None),
        '{"NAME": "a"}': ("missing_value", None),
        '{"origin": {"name": "a"}}': ("missing_value", None),
        "{}": ("missing_value", None),
    }
    assert parse(spark, expected, "status", "name") == list(expected.values())


def test_fields_of_other_tables_stay_null(spark):
    assert parse(
        spark, ['{"name": "a", "fname": "b", "user_id": 1}'], "fname", "user_id"
    ) == [(None, None)]


def test_conform_to_schema_keeps_known_columns_and_fills_missing_with_null(spark):
    input_df = (
        spark.range(1)
        .select(F.lit("A"), F.lit("12"), F.lit(True))
        .toDF("fname", "id", "extra")
    )
    conformed_df = conform_to_schema(input_df, "users")
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("fname", "string"),
        ("lname", "string"),
    ]
    assert collect_sorted_rows(conformed_df) == [(12, "A", None)]


def test_ratios_sort_correctly_beyond_double_precision(spark):
    large_int = 2**61
    ratios = [
        (large_int + 1, large_int),
        (1, 1),
        (large_int, large_int - 1),
        (0, 5),
        (large_int - 1, large_int),
        (2**63 - 1, 1),
    ]
    sorted_rows = (
        create_bigint_df(spark, ratios, "a", "b")
        .orderBy(*descending_by_ratio("a", "b"))
        .collect()
    )
    assert list(map(tuple, sorted_rows)) == sorted(
        ratios, key=lambda pair: -Fraction(*pair)
    )


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    timestamps = pa.table({"at": [datetime(2025, 3, 1, 23, 59, 59, 999_999, UTC)]})
    with override_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        buckets_df = spark.createDataFrame(timestamps).select(
            utc_day("at"), utc_hour("at")
        )
        assert collect_sorted_rows(buckets_df) == [
            (date(2025, 3, 1), datetime(2025, 3, 1, 23))
        ]
