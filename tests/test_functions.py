"""Tests for scalar functions against hand-computed results and Python's standard library.

All invalid values and names are synthetic.
"""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.functions import dates, names, numbers, results, seasons, sql
from matchframe.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates a SQL expression with the given values as column `x`."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], {"x": data_type}
        )
        return df.selectExpr(expression).toArrow()[0].to_pylist()

    return evaluate_expression


def test_parse_double_accepts_only_decimal_strings(evaluate):
    valid_cases = {
        "7": 7,
        " 7 ": 7,
        "-12.5": -12.5,
        "+.5": 0.5,
        "3.": 3,
        "1e1": 10,
        "1E-2": 0.01,
    }
    assert evaluate(numbers.parse_double("x"), valid_cases) == list(
        valid_cases.values()
    )
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "34:12",
        "DNP",
        "1d",
        "1f",
        "1_0",
        "0x10",
        "nan",
        "inf",
        "1e999",
        "7\n",
        "\t7",
        "٣",
    ]
    assert set(evaluate(numbers.parse_double("x"), invalid_inputs)) == {None}


def test_nan_and_infinity_become_null(evaluate):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(numbers.finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parsed_integers_must_fit_in_64_bits(evaluate):
    inputs = ["007", " -7 ", "7.0", str(2**63 - 1), str(2**63)]
    assert evaluate(numbers.parse_id("x"), inputs) == [7, None, None, 2**63 - 1, None]
    assert evaluate(numbers.parse_bigint("x"), inputs) == [7, -7, None, 2**63 - 1, None]


def test_invalid_timestamps_parse_to_null(evaluate):
    invalid_inputs = [
        None,
        "",
        "TBD",
        "now",
        "2021",
        "2021-1-5",
        "31/04/2021",
        "2023-02-29",
        "0000-01-01",
        " 2021-01-05",
        "2021-01-05Z",
        "2021-01-05T10:00",
        "2021-01-05 24:00:00",
        "2021-01-05 23:59:60",
        "2021-01-05 10:00:00 CET",
        "2021-01-05T10:00:00.1234567Z",
        "2021-01-05T10:00:00+25:00",
        "2021-01-05T10:00:00+01:60",
    ]
    assert set(evaluate(dates.parse_timestamp("x"), invalid_inputs)) == {None}
    assert set(evaluate(dates.wall_time("x"), invalid_inputs)) == {None}


def test_timestamps_without_timezone_default_to_utc(evaluate):
    inputs = [
        "2021-03-14",
        "2021-03-14 02:30:00",
        "2021-03-14 02:30:00 UTC",
        "2021-03-14T02:30:00.000Z",
    ]
    expected_ntz = [datetime(2021, 3, 14), *[datetime(2021, 3, 14, 2, 30)] * 3]
    assert evaluate(dates.wall_time("x"), inputs) == expected_ntz
    assert evaluate(dates.parse_timestamp("x"), inputs) == [
        ts.replace(tzinfo=UTC) for ts in expected_ntz
    ]


def test_offsets_beyond_18_hours_are_applied(evaluate):
    inputs = ["2021-01-05T10:00:00+19:00", "2021-01-05 10:00:00-23:59"]
    assert evaluate(dates.wall_time("x"), inputs) == [datetime(2021, 1, 5, 10)] * 2
    expected_utc = [
        datetime(2021, 1, 4, 15, tzinfo=UTC),
        datetime(2021, 1, 6, 9, 59, tzinfo=UTC),
    ]
    assert evaluate(dates.parse_timestamp("x"), inputs) == expected_utc


def test_timestamp_format_and_parse_round_trip(evaluate):
    timestamps = [
        datetime(2021, 11, 7, 5, 30, 0, 1, tzinfo=UTC),
        datetime(1901, 1, 1, tzinfo=UTC),
        None,
    ]
    assert (
        evaluate(
            dates.parse_timestamp(f"({dates.format_utc_timestamp('x')})"),
            timestamps,
            "timestamp",
        )
        == timestamps
    )


utc_offsets = st.integers(1 - 24 * 60, 24 * 60 - 1).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(1500, 1, 1), datetime(9000, 1, 1), timezones=utc_offsets),
        min_size=20,
    )
)
def test_timestamp_applies_offset_and_timestamp_ntz_ignores_it(evaluate, timestamps):
    inputs = [ts.isoformat() for ts in timestamps]
    assert evaluate(dates.parse_timestamp("x"), inputs) == timestamps
    assert evaluate(dates.wall_time("x"), inputs) == [
        ts.replace(tzinfo=None) for ts in timestamps
    ]
    assert evaluate(dates.utc_year(dates.parse_timestamp("x")), inputs) == [
        ts.astimezone(UTC).year for ts in timestamps
    ]


def test_days_remaining_are_floored(evaluate):
    timestamps = [
        datetime(2020, 1, 1),
        datetime(2024, 10, 15, 12),
        datetime(2025, 4, 15),
        datetime(2025, 4, 15, 12),
    ]
    days_expr = seasons.days_remaining("x", "DATE'2025-04-15'")
    assert evaluate(days_expr, timestamps, "timestamp_ntz") == [1931, 181, 0, -1]


def test_late_season_weight_has_lower_bound_only(evaluate):
    weights = evaluate(
        seasons.late_season_weight("x"), [1931, 365, 181, -1, None], "bigint"
    )
    assert weights == [
        0,
        0,
        pytest.approx(0.504110, abs=1e-6),
        pytest.approx(1.002740, abs=1e-6),
        None,
    ]


def test_new_season_starts_in_july(evaluate):
    timestamps = [datetime(2021, 6, 30, 23), datetime(2021, 7, 1)]
    assert evaluate(seasons.regular_season_end("x"), timestamps, "timestamp_ntz") == [
        date(2021, 4, 15),
        date(2022, 4, 15),
    ]


def test_name_token_splits_on_consecutive_whitespace(evaluate):
    raw_names = [" Ann \t Lee Jr.", "Ann", "", None]
    assert evaluate(names.name_token("x", 0), raw_names) == ["Ann", "Ann", None, None]
    assert evaluate(names.name_token("x", 1), raw_names) == ["Lee", None, None, None]


def test_ties_and_null_scores_are_not_wins(evaluate):
    assert evaluate(
        results.is_winning_score("x", "100"), [101, 100, None], "bigint"
    ) == [True, False, False]


def test_playoff_hunt_requires_win_rate_of_at_least_half(evaluate):
    playoff_hunt_expr = results.in_playoff_hunt(results.compute_win_rate("5", "x"))
    assert evaluate(playoff_hunt_expr, [10, 11, 0, None], "bigint") == [1, 0, 0, 0]


@pytest.mark.parametrize("value", [0.1 + 0.2, -1e-300, 1e22, None])
def test_double_literals_preserve_precision(evaluate, value):
    assert evaluate(sql.double(value), [""]) == [value]


def test_string_literals_preserve_quotes_and_backslashes(evaluate):
    assert evaluate(sql.string("O'Neil \\n \\'"), [""]) == ["O'Neil \\n \\'"]
