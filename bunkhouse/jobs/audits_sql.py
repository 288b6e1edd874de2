"""DuckDB reference queries for the audit jobs."""

from bunkhouse.jobs.common_sql import FEED_TABLES, FILE_TABLES, REPORT_TIMESTAMP

_FIELD_RULES = (
    ("room", "id", "type"),
    ("room", "name", "length"),
    ("student", "id", "type"),
    ("student", "birthday", "type"),
    ("student", "name", "length"),
    ("student", "room", "type"),
    ("student", "sex", "length"),
)
_TEXT_LENGTHS = (
    ("room", "name", 0, 255),
    ("student", "name", 0, 255),
    ("student", "sex", 1, 1),
)

SCAN_STUDENT_FILES = f"WITH {FILE_TABLES} SELECT * FROM student_texts"

SCAN_ROOM_FILES = f"WITH {FILE_TABLES} SELECT * FROM room_texts"

TYPED_STUDENT_RECORDS = f"WITH {FEED_TABLES} SELECT seq, id, birthday, name, room, sex, valid FROM student_records"

TYPED_ROOM_RECORDS = f"WITH {FEED_TABLES} SELECT seq, id, name, valid FROM room_records"


def _violations_sql(raw_table_suffix: str, join_keys: str) -> str:
    return " UNION ".join(
        f"""
    SELECT '{table}' AS kind, {join_keys}, '{field}' AS field, if(raw.{field} IS NULL, 'null', '{rule}') AS rule
    FROM {table}_{raw_table_suffix} raw JOIN {table}_records typed USING ({join_keys}) WHERE typed.{field} IS NULL"""
        for table, field, rule in _FIELD_RULES
    )


FEED_VIOLATIONS = f"WITH {FEED_TABLES} {_violations_sql('feed', 'seq')}"

FILE_VIOLATIONS = f"WITH {FILE_TABLES} {_violations_sql('texts', 'file_id, record_no')}"

FIRST_STUDENT_RECORDS = f"""
    WITH {FEED_TABLES}
    SELECT seq, id, birthday, name, room, sex FROM valid_student QUALIFY seq = min(seq) OVER (PARTITION BY id)"""

UNSTORED_STUDENT_RECORDS = f"""
    WITH {FEED_TABLES}
    SELECT seq, id, birthday, name, room, sex FROM valid_student WHERE id NOT IN (SELECT id FROM student)"""

ROOMLESS_STUDENT_RECORDS = f"""
    WITH {FEED_TABLES}
    SELECT seq, id, birthday, name, room, sex FROM valid_student WHERE room NOT IN (SELECT id FROM room)"""

FEED_MISFIT_TEXTS = " UNION ".join(
    f"""
    SELECT '{table}' AS kind, seq, '{field}' AS field, length({field})::INT AS length,
           CASE WHEN length(rtrim({field}, ' ')) > {max_length} THEN 'refused'
                WHEN length({field}) > {max_length} THEN 'cut' ELSE 'padded' END AS action
    FROM {table}_feed WHERE length({field}) NOT BETWEEN {min_length} AND {max_length}"""
    for table, field, min_length, max_length in _TEXT_LENGTHS
)

FEED_FIELD_PROFILE = " UNION ALL ".join(f"""(
    WITH raw AS (SELECT DISTINCT seq, {field} AS v FROM {table}_feed),
         top AS (SELECT v, count(*) AS n FROM raw WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1)
    SELECT '{table}' AS kind, '{field}' AS field, count(*) AS records, count(*) - count(v) AS null_values,
           count(*) FILTER (trim(v, ' ') = '') AS blank_values, count(DISTINCT v) AS distinct_values,
           max(length(v))::INT AS max_length, (SELECT v FROM top) AS top_value, (SELECT n FROM top) AS top_count
    FROM raw)""" for table, field, _ in _FIELD_RULES)

FILE_INTAKE_AUDIT = f"WITH {FILE_TABLES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS kind, file_id,
           CASE WHEN body IS NULL THEN 'missing'
                WHEN file_id IN (SELECT file_id FROM {table}_readable) THEN 'readable' ELSE 'unreadable' END AS status,
           strlen(body) AS size_bytes,
           (SELECT count(*) FROM {table}_records r WHERE r.file_id = f.file_id) AS records,
           (SELECT count(*) FROM {table}_records r WHERE r.file_id = f.file_id AND NOT valid) AS invalid_records,
           CASE WHEN body IS NOT NULL THEN nullif(min(file_id) OVER (PARTITION BY body), file_id) END AS copy_of
    FROM {table}_files f""" for table in ("room", "student"))

JSON_KEY_DRIFT = f"WITH {FILE_TABLES}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS kind, json_key,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           json_key IN ({schema_keys}) AS declared, count(*) AS records, count(DISTINCT file_id) AS files,
           min(received_at) AS first_received
    FROM (SELECT *, types[list_position(keys, json_key)] AS type
          FROM (SELECT *, unnest(list_distinct(keys)) AS json_key FROM {table}_objects))
    GROUP BY ALL"""
    for table, schema_keys in (
        ("room", "'id', 'name'"),
        ("student", "'birthday', 'id', 'name', 'room', 'sex'"),
    )
)

UNKNOWN_ROOMS = f"""
    WITH {FEED_TABLES}
    SELECT room, count(*) AS records, count(DISTINCT id) AS students,
           count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM student)) AS new_students,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM valid_student WHERE room NOT IN (SELECT id FROM known_room) GROUP BY room"""

_TABLE_CHECKS = (
    (
        "room",
        "repeated_id",
        "id IN (SELECT id FROM room GROUP BY id HAVING count(*) > 1)",
    ),
    ("room", "null_field", "id IS NULL OR name IS NULL"),
    ("room", "too_long", "length(name) > 255"),
    ("room", "blank_name", "trim(name, ' ') = ''"),
    (
        "student",
        "repeated_id",
        "id IN (SELECT id FROM student GROUP BY id HAVING count(*) > 1)",
    ),
    (
        "student",
        "null_field",
        "id IS NULL OR birthday IS NULL OR name IS NULL OR room IS NULL OR sex IS NULL",
    ),
    ("student", "too_long", "length(name) > 255 OR length(sex) > 1"),
    ("student", "blank_name", "trim(name, ' ') = ''"),
    (
        "student",
        "unknown_room",
        "NOT EXISTS (SELECT 1 FROM room r WHERE r.id = student.room)",
    ),
    ("student", "future_birthday", f"birthday > {REPORT_TIMESTAMP}"),
    ("student", "other_sex", "sex NOT IN ('F', 'M')"),
)

STORED_TABLE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS failing, min(id) AS first_id
    FROM {table} WHERE {failure_condition}"""
    for table, check_name, failure_condition in _TABLE_CHECKS
)

ROUTE_CONFLICTS = f"""
    WITH filed AS (WITH {FILE_TABLES} SELECT * FROM student_records WHERE valid
                   QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_no DESC) = 1),
         fed AS (WITH {FEED_TABLES} SELECT * FROM valid_student
                 QUALIFY row_number() OVER (PARTITION BY id ORDER BY moment DESC, seq DESC) = 1)
    SELECT id, file_id, record_no, seq, a.birthday <> b.birthday AS birthday_differs, a.name <> b.name AS name_differs,
           a.room <> b.room AS room_differs, a.sex <> b.sex AS sex_differs
    FROM filed a JOIN fed b USING (id)
    WHERE birthday_differs OR name_differs OR room_differs OR sex_differs"""

ROOM_NAME_CLASHES = """
    SELECT id, name, min(id) OVER alike AS first_id, count(*) OVER alike AS namesakes FROM room
    WINDOW alike AS (PARTITION BY trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ')) QUALIFY namesakes > 1"""

BIRTHDAY_SPIKES = """
    WITH days AS (SELECT birthday::DATE AS birth_date, count(*) AS students FROM student GROUP BY ALL)
    SELECT birth_date, students, others / 60 AS usual
    FROM (SELECT *, (SELECT sum(students) FROM days near
                     WHERE near.birth_date BETWEEN days.birth_date - 30 AND days.birth_date + 30) - students AS others
          FROM days)
    WHERE 60 * students >= 3 * (others + 60)"""
