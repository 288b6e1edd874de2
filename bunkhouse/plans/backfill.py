"""Backfill the two age reports for multiple report dates at once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from bunkhouse.functions.ages import (
    TICKS_PER_YEAR,
    age_ticks,
    age_years,
    with_birthday_parts,
)
from bunkhouse.functions.numbers import divide_to_hundredths, integer_divide
from bunkhouse.operators.picking import top_n_per_group
from bunkhouse.plans.reports import TOP_ROOMS


def age_reports_by_date(
    rooms: DataFrame, students: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute reports 2 and 3 for each ``report_date`` in ``dates`` with a single scan of ``students``.

    Rooms are ranked without their names. Only the ten reported rooms per date are broadcast to look up the names.
    """
    report_dates = sorted(set(dates))
    if not report_dates:
        raise ValueError("Give at least one report date.")
    is_average = col("list_no") % 2 == 0
    value = divide_to_hundredths(
        col("total"), when(is_average, col("students")).otherwise(TICKS_PER_YEAR)
    )
    scored = _totals_by_list(rooms, students, report_dates).withColumn(
        "score", when(is_average, 1).otherwise(-1) * value
    )
    top_rooms = top_n_per_group(scored, ["list_no"], "score", "id", TOP_ROOMS).where(
        is_average | isnotnull("score")
    )
    return rooms.join(broadcast(top_rooms), "id").select(
        get(lit(report_dates), integer_divide(col("list_no"), 2).cast("int")).alias(
            "report_date"
        ),
        when(is_average, 2).otherwise(3).alias("report"),
        "place",
        "id",
        "name",
        (value / 100).alias("value"),
    )


def _totals_by_list(
    rooms: DataFrame, students: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Return a ``total`` per room and ``list_no``. Each date has two: the sum of ages, then the age range in ticks."""
    residents, birthday_parts = with_birthday_parts(students, "birthday")
    totals = []
    for report_date in report_dates:
        ticks = age_ticks(birthday_parts, report_date)
        totals += [
            F.sum(age_years(birthday_parts, report_date)),
            F.max(ticks) - F.min(ticks),
        ]
    per_room = residents.groupBy(col("room").alias("id")).agg(
        count("*").alias("students"), array(*totals).alias("totals")
    )
    empty_room_totals = array_repeat(lit(None).cast("long"), len(totals))
    exploded_totals = posexplode(coalesce("totals", empty_room_totals)).alias(
        "list_no", "total"
    )
    return rooms.join(per_room, "id", "left").select("id", "students", exploded_totals)
