"""Tests for calendar age calculation and exact decimal rounding."""

from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from bunkhouse.functions.ages import (
    age_fractional,
    age_parts,
    register_age_functions,
    with_birthday_parts,
)
from bunkhouse.functions.numbers import divide_to_decimal
from tests.comparing import assert_same_rows, rows_of
from tests.snapshots import create_table_df

AS_OF = date(2024, 3, 10)
AGES = {
    datetime(2003, 2, 25): (21, 0, 13),
    datetime(2000, 1, 31): (24, 1, 10),
    datetime(2000, 2, 29): (24, 0, 10),
    datetime(2001, 3, 10): (23, 0, 0),
    datetime(2001, 3, 10, 0, 0, 0, 1): (22, 11, 30),
    datetime(2004, 3, 11): (19, 11, 30),
    datetime(2024, 3, 10): (0, 0, 0),
    datetime(2024, 3, 10, 2, 30): (0, 0, 0),
    datetime(2025, 3, 9): (0, -11, -30),
    datetime(2026, 5, 12): (-2, -2, -2),
}


def create_birthdays_df(spark, as_of):
    """Create a DataFrame of birthdays at every midnight and noon within about five years of ``as_of``."""
    as_of_literal = f"TIMESTAMP_NTZ'{as_of} 00:00:00'"
    return spark.range(-3700, 3700).selectExpr(
        f"{as_of_literal} + make_dt_interval(0, 12 * int(id)) AS birthday"
    )


def test_age_parts_match_expected_values(strained):
    students = create_table_df(
        strained, "student", [(0, birthday, "", 0, "F") for birthday in AGES]
    )
    assert rows_of(students.select(*age_parts("birthday", AS_OF))) == list(
        AGES.values()
    )


@pytest.mark.parametrize(
    "as_of",
    [AS_OF, date(2024, 2, 29), date(2023, 3, 1), date(2023, 12, 31), date(1900, 2, 28)],
)
def test_ages_match_duckdb_across_date_range(strained, as_of):
    birthdays = create_birthdays_df(strained, as_of)
    statement = f"""
        SELECT birthday, year(age)::INT AS years, month(age)::INT AS months, day(age)::INT AS days,
               years + months / 12 + days / 365.25 AS fraction
        FROM (SELECT birthday, age(TIMESTAMP '{as_of}', birthday) AS age FROM born)"""
    expected = (
        duckdb.from_arrow(birthdays.toArrow()).query("born", statement).to_arrow_table()
    )
    for df, birthday in [
        (birthdays, "birthday"),
        with_birthday_parts(birthdays, "birthday"),
    ]:
        ages = df.select(
            "birthday",
            *age_parts(birthday, as_of),
            age_fractional(birthday, as_of).alias("fraction"),
        )
        assert_same_rows(ages.toArrow(), expected)


def test_sql_age_between_timestamps_matches_duckdb(strained):
    register_age_functions(strained, AS_OF)
    birthdays = create_birthdays_df(strained, AS_OF)
    fields = [
        f"extract({field} FROM age(moment, birthday))::INT AS {field}s"
        for field in ("year", "month", "day")
    ]
    pairs = birthdays.withColumn("moment", expr("TIMESTAMP_NTZ'2024-01-31 06:00:00'"))
    expected = (
        duckdb.from_arrow(pairs.toArrow())
        .project(", ".join(["birthday", *fields]))
        .to_arrow_table()
    )
    assert_same_rows(pairs.selectExpr("birthday", *fields).toArrow(), expected)


def test_single_argument_sql_functions_use_report_date(strained):
    register_age_functions(strained, AS_OF)
    ages = strained.sql("""
        SELECT date_part('year', age(born)), extract(DAY FROM age(born)), age_years(born), age_fractional(born),
               date_part('year', age(report_date(), born))
        FROM VALUES (TIMESTAMP_NTZ'2003-02-25'), (NULL) AS people(born)""")
    assert rows_of(ages) == [
        (21, 13, 21, pytest.approx(21 + 13 / 365.25), 21),
        (None,) * 5,
    ]


def test_division_rounds_half_away_from_zero(spark):
    ratios = spark.sql(
        "VALUES (201, 200), (-201, 200), (49, 2), (2, 3), (-1, 1000), (NULL, 0) AS t(a, b)"
    )
    rounded = rows_of(ratios.select(divide_to_decimal(col("a"), col("b"))))
    assert rounded == [
        *((Decimal(text),) for text in ("1.01", "-1.01", "24.50", "0.67", "0.00")),
        (None,),
    ]
