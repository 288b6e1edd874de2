"""DuckDB reference queries for the report jobs."""

from bunkhouse.jobs.audits_sql import BIRTHDAY_SPIKES
from bunkhouse.jobs.common_sql import (
    FEED_TABLES,
    REPORT_TIMESTAMP,
    with_age_columns,
    reports,
    roster,
    summary,
)

ROOM_OCCUPANCY = """
    SELECT r.id, r.name, (SELECT count(*) FROM student s WHERE s.room = r.id) AS count FROM room r ORDER BY r.id"""

YOUNGEST_ROOMS = f"""
    SELECT id, name, average_age FROM {summary("room", "student")} ORDER BY average_age NULLS LAST, id LIMIT 5"""

WIDEST_AGE_GAP_ROOMS = f"""
    SELECT id, name, age_difference FROM {summary("room", "student")}
    WHERE students > 0 ORDER BY age_difference DESC, id LIMIT 5"""

MIXED_SEX_ROOMS = """
    SELECT id, name FROM room
    WHERE id IN (SELECT room FROM student GROUP BY room HAVING min(sex) <> max(sex)) ORDER BY id"""

ROOM_SUMMARY = f"SELECT * FROM {summary('room', 'student')}"

_CREDIBLE_STUDENTS = f"""(
    SELECT * FROM student
    WHERE birthday <= {REPORT_TIMESTAMP} AND birthday::DATE NOT IN (SELECT birth_date FROM ({BIRTHDAY_SPIKES})))"""

CREDIBLE_AGE_REPORTS = f"""
    SELECT report, row_no::INT AS place, id, name, value
    FROM {reports("room", _CREDIBLE_STUDENTS)} WHERE report IN (2, 3)"""

ROOM_ROSTER = f"SELECT * FROM {roster('room', 'student')}"

STUDENT_AGES = (
    f"SELECT id, years, months, days, fractional_age FROM {with_age_columns('student')}"
)

STUDENT_AGES_TODAY = f"""
    SELECT id, birthday, current_date AS report_date, years, months, days
    FROM {with_age_columns("student", "current_date::TIMESTAMP")}"""

AGES_ON_ARRIVAL = f"WITH {FEED_TABLES} SELECT seq, id, years, months, days FROM {with_age_columns('valid_student', 'received_at')}"

_MONTH_STARTS = [
    f"{2023 + month // 12}-{month % 12 + 1:02d}-01" for month in range(3, 15)
]

MONTHLY_REPORT_BACKFILL = " UNION ALL ".join(
    f"""
    SELECT DATE '{day}' AS report_date, report, row_no::INT AS place, id, name, value
    FROM {reports("room", "student", f"TIMESTAMP '{day}'")} WHERE report IN (2, 3)"""
    for day in _MONTH_STARTS
)
