"""Tests for money, date and text expressions against exact arithmetic and known values."""

import hashlib
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse import Calendar
from tallyhouse.functions import dates, money, text

MAX_AMOUNT = Decimal("999999999999999.9999")


def apply(spark, func, dtypes, rows):
    """Evaluate a column function on each row of arguments. Decimals may be passed as strings."""
    string_rows = [[str(value) for value in row] for row in rows]
    df = spark.createDataFrame(
        string_rows, [f"c{i}" for i in range(len(dtypes))]
    ).selectExpr(*[f"CAST(c{i} AS {dtype}) AS c{i}" for i, dtype in enumerate(dtypes)])
    return [value for (value,) in df.select(func(*map(F.col, df.columns))).collect()]


def shares(spark, rows):
    return apply(
        spark, money.pro_rata, [money.MONEY, money.MONEY, "decimal(29,4)"], rows
    )


def exact_share(amount, weight, total_weight):
    if Decimal(total_weight) == 0:
        return Decimal(0)
    units = Fraction(amount) * Fraction(weight) / Fraction(total_weight) * 10_000
    rounded = math.floor(abs(units) + Fraction(1, 2))
    return Decimal(rounded if units > 0 else -rounded).scaleb(-4)


def test_pro_rata_rounds_once_half_away_from_zero(spark):
    cases = {
        (10, 25, 100): "2.5",
        (10, 1, 3): "3.3333",
        (-10, 1, 3): "-3.3333",
        (10, 50, 0): "0",
        ("0.0001", 1, 2): "0.0001",
        ("0.0001", 1, -2): "-0.0001",
        ("0.0001", "4999999999.9999", "10000000000"): "0",
    }
    assert shares(spark, cases) == [Decimal(share) for share in cases.values()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_pro_rata_is_exact_beyond_64_bits(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = [
        (MAX_AMOUNT, MAX_AMOUNT, MAX_AMOUNT),
        (-MAX_AMOUNT, MAX_AMOUNT, MAX_AMOUNT * 2),
        (MAX_AMOUNT, "-12345678901.2345", "99999999999999999999999.9999"),
        ("1000000.0001", "500000", "-1000000"),
    ]
    assert shares(spark, cases) == [exact_share(*case) for case in cases]


amounts = st.decimals(-(10**14), 10**14, places=4) | st.decimals(-100, 100, places=4)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(amounts, amounts, amounts), min_size=60, max_size=60))
def test_pro_rata_matches_rational_arithmetic(spark, triples):
    cases = [(amount, *sorted([a, b], key=abs)) for amount, a, b in triples]
    assert shares(spark, cases) == [exact_share(*case) for case in cases]


def test_ratio_threshold_comparison_is_exact(spark):
    cases = [
        (30, 100),
        ("29999999999999.9999", 10**14),
        (-30, -100),
        (-29, -100),
        (5, 0),
    ]
    cases += [(30, "100.0001"), ("-30", "-100.0001")]

    def meets_threshold(margin, revenue):
        return money.ratio_at_least(margin, revenue, Decimal("0.30"))

    actual = apply(spark, meets_threshold, [money.MONEY_SUM] * 2, cases)
    assert actual == [True, False, True, False, None, False, False]


def test_bucket_lower_bound_floors_positive_and_negative_amounts(spark):
    cases = [(500,), ("499.9999",), (0,), ("-0.01",), (-500,), ("-500.0001",)]
    bounds = apply(
        spark,
        lambda amount: money.bucket_lower_bound(amount, 500),
        [money.MONEY_SUM],
        cases,
    )
    assert bounds == [500, 0, 0, -500, -500, -1000]


def test_currency_text(spark):
    cases = [("1234567.8",), ("0.125",), ("-1234.565",), ("-0.004",)]
    formatted = apply(spark, text.currency_text, [money.MONEY_SUM], cases)
    assert formatted == ["$1,234,567.80", "$0.13", "-$1,234.57", "$0.00"]


def test_percent_text(spark):
    cases = [
        (3145, 10000),
        (-3145, 10000),
        ("3144999.9999", 10**7),
        (1, -10000),
        (5, 0),
    ]
    formatted = apply(spark, text.percent_text, [money.MONEY_SUM] * 2, cases)
    assert formatted == ["31.5%", "-31.5%", "31.4%", "0.0%", "0.0%"]


def test_hash_columns_escapes_separator(spark):
    df = spark.createDataFrame(
        [(1, "a|b", "c"), (1, "a", "b|c"), (None, "é\\", None)],
        "n int, a string, b string",
    )
    hashes = [value for (value,) in df.select(text.hash_columns(df.columns)).collect()]
    hash_inputs = [r"1|a\|b|c", r"1|a|b\|c", r"|é\\|"]
    assert hashes == [
        hashlib.sha256(hash_input.encode()).hexdigest() for hash_input in hash_inputs
    ]


def test_timestamp_ntz_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_ts = datetime(2015, 3, 8, 2, 30, 1, 5)
    tz_aware_ts = datetime(2015, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    df = spark.range(1).select(
        dates.hour_start(dates.timestamp_ntz_literal(dst_gap_ts)),
        dates.timestamp_ntz_literal(tz_aware_ts),
    )
    assert tuple(df.first()) == (datetime(2015, 3, 8, 2), datetime(2014, 12, 31, 23))


def test_calendar_matches_python_datetime_for_all_dates(spark):
    decoded = dates.date_from_key(F.col("date_key"))
    days = Calendar().days(spark).withColumn("decoded", decoded).collect()
    assert [row.full_date for row in days] == [
        date(2010, 1, 1) + timedelta(n) for n in range(7670)
    ]
    for row in days:
        day = row.full_date
        assert tuple(row) == (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.isocalendar().week,
            day.day,
            day.isoweekday(),
            f"{day:%A}",
            day.isoweekday() >= 6,
            False,
            day,
        )
