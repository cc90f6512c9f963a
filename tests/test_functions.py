from __future__ import annotations

import math
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import create_df, settings
from tillhouse.functions import dates, numbers, parsing, text


@pytest.fixture
def apply(spark):
    """Return a function that maps each input string to the result of a SQL expression on the ``value`` column."""

    def evaluate(expression, values):
        df = create_df(
            spark, "value string", [(value,) for value in values]
        ).repartition(1)
        return dict(df.selectExpr("value", expression).collect())

    return evaluate


@pytest.fixture(params=[("UTC", "true"), ("America/Sao_Paulo", "false")])
def any_session(spark, request):
    time_zone, ansi_enabled = request.param
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


def test_id_parsing_strips_only_quotes_and_outer_spaces(apply):
    cases = {
        '" aB"c "': "aBc",
        "a b\t": "a b\t",
        "a\r": "a\r",
        '""': None,
        " ": None,
        "": None,
        None: None,
    }
    assert apply(parsing.as_id("value"), cases) == cases
    assert apply(parsing.as_id_without_cr("value"), ['"a\r" \r']) == {'"a\r" \r': "a"}


def test_parses_integers_and_zip_codes(apply, any_session):
    cases = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.5": None,
        "7\n": None,
        "٣": None,
        "": None,
    }
    assert apply(parsing.as_int("value"), cases) == cases
    zip_cases = {'"01037"': 1037, "abc": None}
    assert apply(parsing.as_zip("value"), zip_cases) == zip_cases


def test_amounts_match_exact_decimal_arithmetic(apply, any_session):
    rng = random.Random(3)
    values = {
        "".join(rng.choices("0599.-+ e,", k=rng.randint(0, 12))) for _ in range(4000)
    }
    values |= {
        "99999999.994",
        "99999999.995",
        "-0.005",
        "0" * 50 + "1",
        "0." + "4" * 60,
    }

    def compute_expected_amount(value):
        if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", value.strip(" ")) or not re.search(
            "[0-9]", value
        ):
            return None
        amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount if abs(amount) < 10**8 else None

    assert apply(parsing.as_money("value"), values) == {
        value: compute_expected_amount(value) for value in values
    }


def test_out_of_range_coordinates_parse_as_null(apply):
    cases = {
        "-46.5": -46.5,
        "-101.5": None,
        "99.999999995": None,
        "1.000000005": 1.00000001,
        "NaN": None,
    }
    assert apply(parsing.as_coordinate("value"), cases) == cases


def test_parses_timestamps(apply, any_session):
    cases = {
        "2017-10-15": datetime(2017, 10, 15),
        " 2017-10-15T00:30:00 ": datetime(2017, 10, 15, 0, 30),
        "2017-12-31 23:59:59.9995": datetime(2018, 1, 1),
        "2017-12-31 23:59:59.99949999": datetime(2017, 12, 31, 23, 59, 59, 999000),
        "    2017-01-01 10:00:00.5": datetime(2017, 1, 1, 10, 0, 0, 500000),
        "0001-01-01": datetime(1, 1, 1),
    }
    malformed = [
        "2018-02-30",
        "0000-01-01",
        "2018",
        "2018-1-1",
        "2018-01-01 10:00",
        "2018-01-01 24:00:00",
    ]
    malformed += [
        "2018-01-01 10:00:60",
        "2018-01-01 10:00:00Z",
        "2018-01-01 10:00:00.",
        "2018-01-01\n",
        "now",
    ]
    cases |= dict.fromkeys(malformed)
    assert apply(parsing.as_time("value"), cases) == cases


def test_second_precision_timestamps_and_dates_avoid_double_rounding(apply):
    round_down_ts = "2017-12-31 23:59:59.4996"
    round_up_ts = "2017-12-31 23:59:59.9999"
    cases = {
        round_down_ts: datetime(2017, 12, 31, 23, 59, 59),
        round_up_ts: datetime(2018, 1, 1),
    }
    assert apply(parsing.as_time("value", decimals=0), cases) == cases
    assert apply(parsing.as_unrounded_date("value"), [round_up_ts]) == {
        round_up_ts: date(2017, 12, 31)
    }


def test_text_cleaning(apply):
    assert apply(text.standardized("value"), [" SÃO\t ", "  "]) == {
        " SÃO\t ": "são\t",
        "  ": None,
    }
    assert apply(text.sanitize_text("value"), [" A\xa0b\t \r\n", "\r"]) == {
        " A\xa0b\t \r\n": " ab",
        "\r": "",
    }
    assert apply(text.strip_outer_quotes("value"), ['""a"b"', ' "a"']) == {
        '""a"b"': 'a"b',
        ' "a"': ' "a',
    }


def test_weeks_start_on_sunday_and_january_first_is_in_week_one(apply):
    cases = {
        "2016-01-01": 1,
        "2016-01-02": 1,
        "2016-01-03": 2,
        "2016-12-31": 53,
        "2017-01-01": 1,
        "2000-12-31": 54,
    }
    assert apply(dates.week_of_year("date(value)"), cases) == cases


def test_datetime_diffs_count_boundaries_across_dst_gap(any_session):
    start = "TIMESTAMP_NTZ '2017-10-14 23:59:00'"
    end = "TIMESTAMP_NTZ '2017-10-15 00:29:00'"
    diff_exprs = (
        diff_fn(start, end)
        for diff_fn in (dates.days_between, dates.hours_between, dates.elapsed_hours)
    )
    row = (
        any_session.range(1)
        .selectExpr(*diff_exprs, dates.truncate_to_hour(end), dates.date_key(end))
        .first()
    )
    assert tuple(row) == (1, 1, 0.5, datetime(2017, 10, 15), 20171015)


def test_safe_division_truncates_toward_zero_and_returns_null_for_zero_divisor(
    any_session,
):
    division_exprs = (
        numbers.safe_int_divide("-7", "2"),
        numbers.safe_int_divide("7", "id"),
        numbers.safe_divide("7", "id"),
    )
    assert tuple(any_session.range(1).selectExpr(*division_exprs).first()) == (
        -3,
        None,
        None,
    )


def test_distance_km_handles_identical_antipodal_and_null_points(spark):
    point_pairs = [
        ("12.3D", "45.6D", "12.3D", "45.6D"),
        ("0D", "-90D", "0D", "90D"),
        ("0D", "0D", "double(NULL)", "0D"),
    ]
    identical_km, antipodal_km, null_km = (
        spark.range(1)
        .selectExpr(*(numbers.distance_km(*pair) for pair in point_pairs))
        .first()
    )
    assert (identical_km, antipodal_km, null_km) == (
        0,
        pytest.approx(math.pi * 6371),
        None,
    )
