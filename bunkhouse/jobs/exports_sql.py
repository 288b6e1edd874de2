"""DuckDB reference queries for the output files of the export jobs."""

from bunkhouse.jobs.common_sql import (
    reports,
    roster,
    summary,
    xml_element,
    xml_round_trip,
)

_REPORTS = reports("room", "student")

EXPORT_REPORTS_JSON = f"SELECT report, row_no, id, name, value FROM {_REPORTS}"

EXPORT_REPORTS_XML = f"SELECT report, row_no, id, {xml_round_trip('name')} AS name, text AS value FROM {_REPORTS}"

EXPORT_REPORTS_COMBINED_XML = f"""
    SELECT report, row_no,
           concat('<Row>', {xml_element("id")}, {xml_element("name")},
                  '<' || tag || '>' || text || '</' || tag || '>', '</Row>') AS xml
    FROM {_REPORTS}"""


def _json_string(expr: str) -> str:
    """Return SQL that encodes ``expr`` as a JSON string.

    DuckDB escapes the same characters as the exporter but uses uppercase hex digits, so those are lowercased.
    """
    return f"""'"' || array_to_string(list_transform(string_split({expr}, ''),
               lambda c: if(c < ' ', lower(to_json(c)::VARCHAR), to_json(c)::VARCHAR)[2:-2]), '') || '"'"""


EXPORT_STUDENTS_JSON = f"""
    SELECT id, concat('{{"birthday":"', strftime(birthday, '%Y-%m-%dT%H:%M:%S.%f'), '","id":', id,
                      ',"name":', {_json_string("name")}, ',"room":', room, ',"sex":', {_json_string("sex")}, '}}')
               AS json
    FROM student"""

EXPORT_ROOMS_JSON = f"""SELECT id, concat('{{"id":', id, ',"name":', {_json_string("name")}, '}}') AS json FROM room"""

EXPORT_ROSTER_XML = f"""
    SELECT coalesce({xml_round_trip("COLUMNS(*)::VARCHAR")}, 'None')
    FROM (SELECT * REPLACE (replace(strftime(birthday, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS birthday)
          FROM {roster("room", "student")})"""

EXPORT_SUMMARY_XML = f"""
    SELECT coalesce({xml_round_trip("COLUMNS(*)::VARCHAR")}, 'None')
    FROM (SELECT * REPLACE (average_age::DECIMAL(10, 2) AS average_age,
                            age_difference::DECIMAL(10, 2) AS age_difference)
          FROM {summary("room", "student")})"""

EXPORT_ROOM_DOCUMENTS = f"""
    SELECT room_id AS id, room_name AS name, page, count(student_id)::INT AS students,
           coalesce(string_agg(student_id::VARCHAR, ',' ORDER BY student_id), '') AS student_ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY room_id ORDER BY student_id) + 99) // 100 AS page
          FROM {roster("room", "student")})
    GROUP BY ALL"""

RESTORE_FROM_EXPORT = """
    SELECT 'room' AS table_name, count(*) AS equal, 0::BIGINT AS changed, 0 AS missing, 0::BIGINT AS extra FROM room
    UNION ALL
    SELECT 'student', count(r.id), 0, count(*) - count(r.id), 0 FROM student s LEFT JOIN room r ON r.id = s.room"""
