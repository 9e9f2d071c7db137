"""Tests for cell parsing, rounding and time arithmetic. The malformed values are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lanewise.functions import cells, numbers, times
from tests.support import to_tuples

TEN_AM = datetime(2026, 3, 1, 10)
PARSER_CASES = {
    cells.text: {
        "007": "007",
        "  ": "  ",
        " NA ": " NA ",
        "Null": "Null",
        "NA": None,
        "": None,
        None: None,
    },
    cells.label: {
        "\t North\xa0\u3000": "North",
        "Côte, Est": "Côte, Est",
        " NA ": "NA",
        "NAN": "NAN",
        **dict.fromkeys(
            [None, "", "NA", "null", " nan ", " None", "\u2003"], "unknown"
        ),
    },
    cells.status: {
        " Completed ": "completed",
        "NAN": "nan",
        "ÉCHEC": "échec",
        "N/A": "unknown",
    },
    cells.number: {
        " 5 ": 5.0,
        "+7": 7.0,
        ".5": 0.5,
        "-3.": -3.0,
        "1.5E+3": 1500.0,
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "1,250.00",
                "$75",
                "12f",
                "1.0d",
                "0x10",
                "inf",
                "NaN",
                "1e999",
                "５",
            ]
        ),
    },
    cells.timestamp: {
        "2026-03-01": datetime(2026, 3, 1),
        "2026-03-01T10:00:00": TEN_AM,
        "2026-03-01 10:00:00Z": TEN_AM,
        "2026-03-01 10:00:00-23:30": TEN_AM,
        "2026-03-01 10:00:00.25+02:00": TEN_AM.replace(microsecond=250_000),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            [
                None,
                "",
                "2026",
                "2026-3-1",
                "2026-02-29",
                "0000-01-01",
                "2026-03-01Z",
                " 2026-03-01",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-03-01 10:00",
                "2026-03-01 24:00:00",
                "2026-03-01 10:00:00.1234567",
                "2026-03-01\n",
            ]
        ),
    },
    cells.date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2025-02-29", "2025-01-01 00:00:00", "NaT"]),
    },
    cells.flag: {
        "True": True,
        "TRUE": True,
        " True": False,
        "1": False,
        "False": False,
        None: False,
    },
}


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_cell_parsers_handle_valid_and_malformed_values(spark, read):
    input_df = spark.createDataFrame(pa.table({"cell": list(PARSER_CASES[read])}))
    assert dict(to_tuples(input_df.select("cell", read("cell")))) == PARSER_CASES[read]


def test_valid_amount_bounds_are_inclusive(spark):
    expected = {
        0.009: False,
        0.01: True,
        1e6: True,
        1_000_000.01: False,
        -5.0: False,
        None: False,
    }
    input_df = spark.createDataFrame(pa.table({"amount": list(expected)}))
    assert (
        dict(to_tuples(input_df.select("amount", cells.is_valid_amount(col("amount")))))
        == expected
    )


@pytest.mark.parametrize(
    ("decimals", "expected"),
    [
        (0, {0.5: 0.0, 1.5: 2.0, -2.5: -2.0, 266.6: 267.0, 1e15: 1e15}),
        (1, {0.25: 0.2, 0.35: 0.4, 12.25: 12.2, 12.35: 12.4, 12.2501: 12.3}),
        (
            2,
            {
                0.125: 0.12,
                2.675: 2.68,
                304.41499999999996: 304.42,
                304.415: 304.42,
                304.4149: 304.41,
            },
        ),
    ],
)
def test_round_half_even_tolerates_floating_point_error(spark, decimals, expected):
    input_df = spark.createDataFrame(pa.table({"value": list(expected)}))
    assert (
        dict(
            to_tuples(
                input_df.select(
                    "value", numbers.round_half_even(col("value"), decimals)
                )
            )
        )
        == expected
    )


def test_rounding_never_returns_negative_zero(spark):
    assert (
        str(spark.range(1).select(numbers.round_half_even(lit(-0.01), 1)).first()[0])
        == "0.0"
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_interval = {
        "start": [datetime(2026, 3, 8, 1)],
        "end": [datetime(2026, 3, 8, 2, 45)],
    }
    result_df = spark.createDataFrame(
        pa.table(dst_interval), "start timestamp_ntz, end timestamp_ntz"
    ).select(
        times.hours_between(col("start"), col("end")),
        times.floor_to_interval("end", 30),
    )
    assert to_tuples(result_df) == [(1.75, datetime(2026, 3, 8, 2, 30))]
