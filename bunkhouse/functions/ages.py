"""Calendar age in years, months and days, computed by field-wise subtraction.

A negative time-of-day difference borrows one day, and a negative day difference borrows the length
of the earlier timestamp's month. A birthday after the report date gives the same values negated.
Approximations using ``months_between`` or ``datediff / 365.25`` are wrong around birthdays and month ends.

The expressions are built as SQL strings so that the column functions and the registered SQL
functions share one implementation. They never convert to a time-zone-aware timestamp, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

# Fractional age is years + months / 12 + days / 365.25. In ticks of 1/5844 year all three terms
# are integers, so ages can be compared and subtracted exactly.
TICKS_PER_YEAR = 5844
TICKS_PER_MONTH = 487
TICKS_PER_DAY = 16


class TimestampParts(NamedTuple):
    """SQL expressions for a timestamp and the parts needed to compute an age."""

    timestamp: str
    month_count: str
    day: str
    clock: str
    month_length: str

    @classmethod
    def of(cls, timestamp: str) -> TimestampParts:
        """Build the parts from a column name or SQL expression."""
        return cls(
            timestamp=timestamp,
            month_count=f"(12 * year({timestamp}) + month({timestamp}))",
            day=f"day({timestamp})",
            clock=f"({timestamp} - cast(cast({timestamp} AS DATE) AS TIMESTAMP_NTZ))",
            month_length=f"day(last_day({timestamp}))",
        )

    @classmethod
    def start_of(cls, day: date) -> TimestampParts:
        """Build the parts for midnight on ``day`` as SQL literals."""
        return cls(
            timestamp=f"TIMESTAMP_NTZ'{day.year:04d}-{day.month:02d}-{day.day:02d} 00:00:00'",
            month_count=str(12 * day.year + day.month),
            day=str(day.day),
            clock="INTERVAL '0 00:00:00' DAY TO SECOND",
            month_length=str(monthrange(day.year, day.month)[1]),
        )


class _Age(NamedTuple):
    """SQL expressions for an age as signed whole months and remaining days."""

    months: str
    days: str

    @property
    def years(self) -> str:
        return f"int({self.months} div 12)"

    @property
    def ticks(self) -> str:
        return f"({TICKS_PER_MONTH}L * {self.months} + {TICKS_PER_DAY} * {self.days})"

    def parts(self) -> list[Column]:
        fields = {
            "years": self.years,
            "months": f"{self.months} % 12",
            "days": self.days,
        }
        return [expr(sql).alias(name) for name, sql in fields.items()]


def get_current_date(spark: SparkSession) -> date:
    """Return the current date in the session time zone. Call once per run and reuse the result."""
    return spark.sql("SELECT current_date() FROM VALUES (0)").first()[0]


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return expr(TimestampParts.start_of(day).timestamp)


def age_years(birthday: str | TimestampParts, as_of: date) -> Column:
    """Return the age in completed years at the start of ``as_of``."""
    return expr(_age_on_date(birthday, as_of).years)


def age_parts(birthday: str | TimestampParts, as_of: date) -> list[Column]:
    """Return the age as ``years``, ``months`` (0 to 11) and ``days`` (0 to 30) columns."""
    return _age_on_date(birthday, as_of).parts()


def age_between(birthday_col: str, reference_col: str) -> list[Column]:
    """Return the age at each row's ``reference_col`` timestamp as ``years``, ``months`` and ``days`` columns."""
    return _age_at(
        TimestampParts.of(birthday_col), TimestampParts.of(reference_col)
    ).parts()


def age_ticks(birthday: str | TimestampParts, as_of: date) -> Column:
    """Return the fractional age as an integer number of ticks."""
    return expr(_age_on_date(birthday, as_of).ticks)


def age_fractional(birthday: str | TimestampParts, as_of: date) -> Column:
    """Return the fractional age in years."""
    return age_ticks(birthday, as_of) / TICKS_PER_YEAR


def with_birthday_parts(
    df: DataFrame, birthday_col: str
) -> tuple[DataFrame, TimestampParts]:
    """Precompute the birthday parts as columns for reuse when calculating ages on multiple dates."""
    part_cols = TimestampParts(*(f"_born_{field}" for field in TimestampParts._fields))
    return (
        df.withColumns(
            {
                name: expr(sql)
                for name, sql in zip(part_cols, TimestampParts.of(birthday_col))
            }
        ),
        part_cols,
    )


def register_age_functions(spark: SparkSession, as_of: date) -> None:
    """Register temporary SQL functions for calendar age in the session.

    ``age(moment, birthday)`` and ``age(birthday)`` return an interval for use with ``extract`` and
    ``date_part``; ``age_years(birthday)`` and ``age_fractional(birthday)`` return numbers. The
    single-argument forms compute the age at the start of ``as_of``, which ``report_date()`` returns.

    Spark cannot order intervals that mix months and days. ``age_length(birthday)`` returns the age,
    including the time-of-day remainder, as a day-time interval with 360-day years and 30-day months.
    It can be sorted, aggregated and compared with ``length_of(years, months, days)``.
    """
    report_ts = TimestampParts.start_of(as_of).timestamp
    # A null birthday must return a null age, so a date before year 1 marks an omitted argument.
    sentinel = "TIMESTAMP_NTZ'0000-01-01 00:00:00'"
    months, days = _age_at(
        TimestampParts.of(f"if(born = {sentinel}, moment, born)"),
        TimestampParts.of(f"if(born = {sentinel}, {report_ts}, moment)"),
    )
    age = _age_on_date("born", as_of)
    birth_time = TimestampParts.of("born").clock
    time_remainder = f"if(born > {report_ts} OR born = cast(born AS DATE), -{birth_time}, INTERVAL 1 DAY - {birth_time})"
    for definition in (
        f"age_length(born TIMESTAMP_NTZ) RETURN make_dt_interval(30 * {age.months} + {age.days}) + {time_remainder}",
        "length_of(y INT, m INT DEFAULT 0, d INT DEFAULT 0) RETURN make_dt_interval(360 * y + 30 * m + d)",
        f"age(moment TIMESTAMP_NTZ, born TIMESTAMP_NTZ DEFAULT {sentinel}) RETURN make_interval(0, {months}, 0, {days})",
        f"age_years(born TIMESTAMP_NTZ) RETURN {age.years}",
        f"age_fractional(born TIMESTAMP_NTZ) RETURN {age.ticks} / {TICKS_PER_YEAR}",
        f"report_date() RETURN cast({report_ts} AS DATE)",
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _age_on_date(birthday: str | TimestampParts, as_of: date) -> _Age:
    return _age_at(
        TimestampParts.of(birthday) if isinstance(birthday, str) else birthday,
        TimestampParts.start_of(as_of),
    )


def _age_at(birth: TimestampParts, reference: TimestampParts) -> _Age:
    def if_negative_age(then_sql: str, else_sql: str) -> str:
        return f"if({birth.timestamp} > {reference.timestamp}, {then_sql}, {else_sql})"

    sign = if_negative_age("-1", "1")
    day_borrow = if_negative_age(
        f"{birth.clock} < {reference.clock}", f"{reference.clock} < {birth.clock}"
    )
    day_diff = f"({sign} * ({reference.day} - {birth.day}) - int({day_borrow}))"
    month_borrow = f"int({day_diff} < 0)"
    return _Age(
        months=f"({reference.month_count} - {birth.month_count} - {sign} * {month_borrow})",
        days=f"({sign} * ({day_diff} + {month_borrow} * {if_negative_age(reference.month_length, birth.month_length)}))",
    )
