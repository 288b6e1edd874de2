"""Room rosters: rooms joined to their students, in flat or nested form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, lit, sort_array, struct

from bunkhouse.functions.numbers import integer_divide
from bunkhouse.operators.key_windows import KeyWindow, apply_key_window
from bunkhouse.operators.skew import lookup_join


def roster(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Return one row per room and student. An empty room has one row with null student columns.

    This is a left join of rooms to students, written as an inner join plus an anti join because a
    skewed key cannot be split on the nullable side of an outer join.
    """
    room_lookup = rooms.select(
        col("id").alias("room_id"), col("name").alias("room_name")
    )
    renamed_students = students.withColumnsRenamed(
        {"room": "room_id", "id": "student_id", "name": "student_name"}
    )
    occupied = lookup_join(
        renamed_students, room_lookup, "room_id", spread_by=["student_id"]
    )
    empty = room_lookup.join(
        renamed_students.groupBy("room_id").count(), "room_id", "left_anti"
    )
    return occupied.unionByName(empty, allowMissingColumns=True).select(
        "room_id", "room_name", "student_id", "student_name", "birthday", "sex"
    )


def paginate_rosters(
    rooms: DataFrame, students: DataFrame, page_size: int = 100
) -> DataFrame:
    """Return each room with its students nested in id order, paginated to keep row size bounded."""

    def build_pages(df: DataFrame, window: KeyWindow) -> DataFrame:
        page = integer_divide(col("number") - 1, page_size) + 1
        student_array = sort_array(
            collect_list(struct("id", "birthday", "name", "sex"))
        )
        numbered = window.with_row_number(df, "number")
        return numbered.groupBy("room", page.alias("page")).agg(
            student_array.alias("students")
        )

    pages = apply_key_window(students, "room", ["id"], build_pages)
    room_lookup = rooms.withColumnRenamed("id", "room")
    occupied = lookup_join(
        pages, room_lookup, "room", spread_by=["page"], sample_from=students
    )
    empty = room_lookup.join(students.groupBy("room").count(), "room", "left_anti")
    return occupied.unionByName(
        empty.withColumns({"page": lit(1), "students": array()})
    ).select(col("room").alias("id"), "name", "page", "students")
