from datetime import UTC, date, datetime

import pytest

from tests.comparing import records
from tests.made_up import INF, NAN
from tractwise.functions.numeric import capped_bucket, safe_log, safe_ratio
from tractwise.functions.sql import literal, quote
from tractwise.functions.temporal import utc_date
from tractwise.session import session_settings


def collect_expr_values(df, expression):
    return [value for (value,) in records(df.selectExpr(expression))]


@pytest.mark.parametrize("raw_strings", ["true", "false"])
def test_literals_round_trip(spark, raw_strings):
    strings = [
        "",
        "plain",
        "it's",
        "a\\b",
        "${spark.app.name}",
        "line\nbreak",
        "🌊",
        '"',
    ]
    constants = [*strings, 0.1, -1e-300, 5e-324, -INF, -(2**63), True, None]
    with session_settings(
        spark, {"spark.sql.parser.escapedStringLiterals": raw_strings}
    ):
        assert (
            list(spark.range(1).selectExpr(*map(literal, constants)).first())
            == constants
        )


def test_quote_handles_special_characters(spark):
    name = "a.b `c`"
    assert collect_expr_values(spark.range(1).toDF(name), quote(name)) == [0]


def test_capped_bucket_is_right_closed_with_upper_cap_only(frame):
    incomes = [-3.1, 0.0, 1.5, 1.51, 6.0, 6.01, 1e300, None, NAN, -INF]
    df = frame("x double", zip(incomes))
    assert collect_expr_values(df, capped_bucket("x", 1.5, 5)) == [
        -2,
        0,
        1,
        2,
        4,
        5,
        5,
        5,
        5,
        5,
    ]


def test_safe_ratio_is_null_unless_operands_and_result_are_finite(frame):
    pairs = [
        (6.0, 3.0),
        (1.0, 0.0),
        (0.0, -0.0),
        (None, 2.0),
        (1.0, INF),
        (1e308, 1e-9),
    ]
    assert collect_expr_values(
        frame("a double, b double", pairs), safe_ratio("a", "b")
    ) == [2.0, *[None] * 5]


def test_safe_log_is_null_unless_input_is_positive_and_finite(frame):
    df = frame("x double", zip([1.0, 0.0, -1.0, INF, NAN]))
    assert collect_expr_values(df, safe_log("x")) == [0.0, *[None] * 4]


def test_utc_date_ignores_session_time_zone(spark, frame):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = collect_expr_values(
            frame("t timestamp", zip(timestamps)), utc_date("t")
        )
    assert dates == [date(2024, 3, 1), date(1969, 12, 31)]
