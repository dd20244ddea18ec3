import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from stopclock.functions import clock, measures, parsing


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            parsing.decimal_number,
            {
                " 6.5 ": 6.5,
                "+7": 7.0,
                "1.20e+01": 12.0,
                ".5": 0.5,
                "5.": 5.0,
                "-1E-2": -0.01,
            },
            [
                "",
                ".",
                "12,5",
                "NaN",
                "inf",
                "1e999",
                "1d",
                "0x1p3",
                "\t5",
                "5\n",
                "１２",
            ],
        ),
        (
            parsing.whole_number,
            {"3.0": 3, "1e2": 100, "-4": -4, "999999999999999": 10**15 - 1},
            ["2.5", "4a", "1e15"],
        ),
        (
            parsing.service_seconds,
            {
                "8:05:00": 29100,
                " 08:30 ": 30600,
                "25:10:00": 90600,
                "0:99:99": 6039,
                "9999:0": 35996400,
            },
            ["0830", "--:--", "8:05:00 PM", "1:2:3:4", "10000:00", "8:", "-1:00"],
        ),
        (
            parsing.service_date,
            {
                "19700101": date(1970, 1, 1),
                "20240229": date(2024, 2, 29),
                "20371231": date(2037, 12, 31),
            },
            [
                "20250229",
                "20251301",
                "19691231",
                "20380101",
                "2025-11-03",
                " 20251103",
                "2025113",
            ],
        ),
        (
            lambda text: parsing.id_part(text, 1),
            {"47-20864": "20864", "a-b-c": "b", "a-": ""},
            ["910", ""],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert evaluate_column_function(spark, function, expected) == expected


def test_local_datetime_handles_daylight_saving(spark):
    expected = {
        1762061400: datetime(2025, 11, 2, 1, 30),
        1762065000: datetime(2025, 11, 2, 1, 30),
        1741503599: datetime(2025, 3, 9, 1, 59, 59),
        1741503600: datetime(2025, 3, 9, 3),
        1: datetime(1969, 12, 31, 19, 0, 1),
        **dict.fromkeys([0, -5, 2**31, 1762061400000, 2**63 - 1, None]),
    }
    assert (
        evaluate_column_function(spark, clock.local_datetime, expected, "bigint")
        == expected
    )


def test_seconds_of_day_before_and_after_1970(spark):
    actual = evaluate_column_function(
        spark,
        lambda epoch: clock.seconds_of_day(clock.local_datetime(epoch)),
        [1, 1762065000],
        "bigint",
    )
    assert actual == {1: 68401, 1762065000: 5400}


def test_ratio_sort_key_orders_ratios_beyond_double_precision(spark):
    large_int = 10**11
    ratios = [
        (large_int + 1, large_int),
        (large_int + 2, large_int + 1),
        (2, 6),
        (1, 3),
        (-1, 3),
        (5, 0),
    ]
    assert ratios[0][0] / ratios[0][1] == ratios[1][0] / ratios[1][1]
    df = spark.createDataFrame(ratios, "a bigint, b bigint").select(
        measures.ratio_sort_key(col("a"), col("b"))
    )
    keys = [key for (key,) in df.collect()]
    assert keys[0] > keys[1] > keys[2] == keys[3] > keys[4]
    assert keys[5] is None


def test_minutes_text(spark):
    expected = {
        2.44: "2.4 minutes",
        -0.01: "0.0 minutes",
        -1420.06: "-1420.1 minutes",
        None: None,
    }
    assert (
        evaluate_column_function(spark, measures.minutes_text, expected, "double")
        == expected
    )


def test_number_parsers_match_reference_regex_without_using_rlike(spark):
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("09.+-eEdF/ \t\0", repeat=length)
    ]
    texts += [
        "0x1p3",
        "0X1P3",
        "-0x.8p1",
        "+Infinity",
        "-nan",
        " 1e+2 ",
        " \t1",
        "1\n ",
        " 1",
        "1_0",
    ]
    expected_decimals = {
        text: float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    }
    expected_integers = {
        text: value
        for text, value in expected_decimals.items()
        if value is not None and abs(value) < 1e15
    }
    expected_integers = dict.fromkeys(texts) | {
        text: value for text, value in expected_integers.items() if value.is_integer()
    }
    for function, expected in (
        (parsing.decimal_number, expected_decimals),
        (parsing.whole_number, expected_integers),
    ):
        assert evaluate_column_function(spark, function, texts) == expected
        assert "rlike" not in str(function(col("value"))).lower()
