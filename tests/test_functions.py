"""Edge case tests for the column expressions."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hashmark.functions import motion, numeric, orientation, roles, situation, text
from hashmark.functions.motion import Vector
from hashmark.session import create_small_dataframe


def assert_expression_results(spark, schema, expression, cases):
    """Check `expression` against each case: a tuple of inputs, passed as columns, followed by the expected value."""
    input_df = create_small_dataframe(spark, [case[:-1] for case in cases], schema)
    results = input_df.select(expression(*map(col, input_df.columns))).collect()
    assert [result for (result,) in results] == pytest.approx(
        [case[-1] for case in cases]
    )


def read(spark, reader, texts):
    return [
        value
        for (value,) in create_small_dataframe(spark, zip(texts), "text string")
        .select(reader("text"))
        .collect()
    ]


def test_halves_round_away_from_zero(spark):
    cases = [(0.125, 0.13), (-0.125, -0.13), (1.005, 1.0), (1e20, 1e20), (None, None)]
    assert_expression_results(
        spark, "v double", lambda value: numeric.round_half_up(value, 2), cases
    )


def test_bins_include_upper_bound_and_tolerate_floating_point_error(spark):
    cases = [(0.0, 0), (0.3 - 1e-16, 3), (0.2999, 2), (1.0, 9), (None, None)]
    assert_expression_results(
        spark,
        "v double",
        lambda value: numeric.equal_width_bin(value, 0.0, 1.0, 10),
        cases,
    )


def test_game_seconds(spark):
    cases = [
        (2, "07:30:00", 2250),
        (5, "10:00:00", -300),
        (4, "7:30", None),
        (4, " 7:30", 450),
        (None, "07:30", None),
    ]
    assert_expression_results(
        spark, "quarter bigint, clock string", situation.game_seconds, cases
    )


def test_yards_to_goal(spark):
    cases = [
        ("A", "A", 30.0, 70),
        ("B", "A", 30.0, 30),
        (None, "A", None, 50),
        ("A", None, 30.0, 30),
    ]
    assert_expression_results(
        spark, "side string, team string, line double", situation.yards_to_goal, cases
    )


def test_personnel_type(spark):
    cases = [
        (None, "conventional"),
        ("6 OL, 1 RB", "non-conventional"),
        ("6 ol", "conventional"),
    ]
    assert_expression_results(spark, "text string", situation.personnel_type, cases)


def test_height_inches(spark):
    cases = [
        ("6'02\"", 74),
        ("6-2", 74),
        ("5-11", 71),
        ("6'2\"", None),
        ("6 ft 2", None),
        ("", None),
    ]
    assert_expression_results(spark, "height string", roles.height_inches, cases)


def test_player_side(spark):
    cases = [
        ("home", "A", "A", "offense"),
        ("away", "B", "A", "offense"),
        ("home", "B", "A", "defense"),
    ]
    cases += [
        ("HOME", "A", "A", "other"),
        ("away", None, "A", "other"),
        (None, "A", "A", "other"),
    ]
    assert_expression_results(
        spark, "team string, possession string, home string", roles.player_side, cases
    )


def test_oriented_heading(spark):
    schema = "heading double, attack int"
    cases = [(90.0, -1, 270), (270.0, -1, 90), (180.0, 1, 180)]
    assert_expression_results(
        spark, schema, orientation.oriented_heading, [*cases, (180.0, -1, None)]
    )
    assert_expression_results(
        spark,
        schema,
        lambda *inputs: orientation.oriented_heading(*inputs, wrap=True),
        [*cases, (180.0, -1, 0)],
    )


def test_heading_gap(spark):
    assert_expression_results(
        spark,
        "a double, b double",
        motion.heading_gap,
        [(350.0, 10.0, 340), (None, 10.0, None)],
    )
    cases = [(350.0, 10.0, 20), (10.0, 730.0, 0), (None, 10.0, None)]
    assert_expression_results(
        spark,
        "a double, b double",
        lambda a, b: motion.heading_gap(a, b, wrap=True),
        cases,
    )


def test_heading_from_displacement(spark):
    def compute_heading(x, y):
        return motion.positive_heading(
            motion.signed_heading(Vector(lit(0.0), lit(0.0)), Vector(x, y))
        )

    cases = [
        (0.0, 1.0, 0),
        (-1.0, 0.0, 90),
        (-1.0, -0.0, 90),
        (0.0, -1.0, 180),
        (1.0, 0.0, 270),
        (0.0, 0.0, 270),
    ]
    assert_expression_results(spark, "x double, y double", compute_heading, cases)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 4000), st.floats(0, 360)), min_size=1))
def test_velocity_magnitude_equals_speed(spark, readings):
    cases = [(speed / 100, heading, speed / 100) for speed, heading in readings]
    assert_expression_results(
        spark,
        "speed double, heading double",
        lambda *inputs: motion.velocity(*inputs).length(),
        cases,
    )


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a ,"\\$é'), min_size=1, max_size=6), min_size=5))
def test_csv_fields_round_trip(spark, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        assert (
            read(
                spark,
                lambda name: text.csv_fields(col(name)),
                buffer.getvalue().splitlines(),
            )
            == records
        )


def test_long_quoted_field_is_not_split(spark):
    (fields,) = read(
        spark,
        lambda name: text.csv_fields(col(name)),
        ['1,"' + 'a, ""b"" ' * 50_000 + '",2'],
    )
    assert fields == ["1", 'a, "b" ' * 50_000, "2"]


@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (text.read_string, {" NA": " NA", "na": "na", " ": " "}, []),
        (
            text.read_integer,
            {
                "12": 12,
                " -12.00 ": -12,
                "+7.": 7,
                "1e5": 100_000,
                "9007199254740993.0": 9007199254740993,
            },
            ["198.5", "215 lb", "9223372036854775808", "1e-1", "1e30", "0x10", "."],
        ),
        (
            text.read_double,
            {"1.5": 1.5, " -.5e1 ": -5.0, "3.": 3.0},
            ["1d", "2f", "Infinity", "1e999", "0x1p3", "10-15"],
        ),
        (text.read_boolean, {"TRUE": True, "False": False}, ["yes", "1", "t", " true"]),
        (
            text.read_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29 10:00:00"],
        ),
        (
            text.read_timestamp,
            {"2024-03-10 02:30:00.1": datetime(2024, 3, 10, 2, 30, 0, 100_000)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 25:00:00",
                "2024-03-10 02:30:00Z",
            ],
        ),
    ],
)
def test_readers_parse_valid_formats_and_return_null_otherwise(
    spark, reader, good, bad
):
    null_cases = [*bad, *text.NULL_MARKERS, None]
    assert read(spark, reader, [*good, *null_cases]) == [
        *good.values(),
        *(None for _ in null_cases),
    ]
