"""DuckDB reference queries for the script jobs when run with their bundled scripts."""

from bunkhouse.jobs.common_sql import (
    REPORT_TIMESTAMP,
    with_age_columns,
    reports,
    xml_escaped,
)

_CENSUS = f"""(
    SELECT 1 AS statement_no, row_number() OVER (ORDER BY sex) AS row_no, 'sex' AS label_name, sex AS label,
           'students' AS total_name, count(*) AS total
    FROM student GROUP BY sex
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY years), 'age', years::VARCHAR, 'students', count(*)
    FROM {with_age_columns("student")} GROUP BY years
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY room), 'crowded_room', room::VARCHAR, 'students', count(*)
    FROM student GROUP BY room HAVING count(*) > 10
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY id), 'repeated_id', id::VARCHAR, 'copies', count(*)
    FROM student GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 5, 1, 'kind', 'empty', 'rooms', count(*) FROM room WHERE id NOT IN (SELECT room FROM student))"""

SQL_BATCH = f"SELECT statement_no, label, total FROM {_CENSUS}"

SQL_AGE_ORDERING = f"""
    WITH ages AS (SELECT *, age({REPORT_TIMESTAMP}, birthday) AS age FROM {with_age_columns("student")})
    SELECT 1 AS statement_no, row_number() OVER (ORDER BY age DESC, id) AS row_no, id, years, months, days FROM ages
    UNION ALL
    SELECT 2, dense_rank() OVER (ORDER BY room), room, years, months, days FROM ages
    QUALIFY row_number() OVER (PARTITION BY room ORDER BY age DESC, days) = 1
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY id), id, years, months, days FROM ages
    WHERE age >= INTERVAL 258 MONTH"""

EXPORT_CUSTOM_SQL = f"""
    SELECT statement_no AS output, row_no, unnest([label_name, total_name]) AS column_name,
           unnest([label, total::VARCHAR]) AS value
    FROM {_CENSUS}"""

EXPORT_CUSTOM_COMBINED_XML = f"""
    SELECT statement_no AS output, row_no,
           format('<Row><{{0}}>{{1}}</{{0}}><{{2}}>{{3}}</{{2}}></Row>',
                  label_name, {xml_escaped("label")}, total_name, total) AS xml
    FROM {_CENSUS}"""

EXPORT_SCRIPTED_REPORTS = (
    f"SELECT report, row_no, id, name, value FROM {reports('room', 'student')}"
)
