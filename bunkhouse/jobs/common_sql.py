"""DuckDB SQL fragments shared by the reference queries of several jobs.

They favor simplicity over scalability, and share no logic with the Spark implementation
they are compared against.
"""

REPORT_TIMESTAMP = "TIMESTAMP '2024-03-10'"

_INTEGER = "CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?[0-9]+') THEN try_cast(trim({0}, ' ') AS BIGINT) END"
_NAME = "CASE WHEN length(rtrim(name, ' ')) <= 255 THEN left(name, 255) END"
_SEX = "CASE WHEN length(rtrim(sex, ' ')) <= 1 THEN left(sex || ' ', 1) END"
_BIRTHDAY = r"""
    CASE WHEN regexp_full_match(
                  trim(birthday, ' '), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
              AND trim(birthday, ' ') >= '0001'
         THEN try_cast(trim(birthday, ' ') AS TIMESTAMP) END"""


def typed_rooms(records: str) -> str:
    """Return SQL that casts raw room records to their column types and adds a ``valid`` flag."""
    return f"""
    SELECT *, id IS NOT NULL AND name IS NOT NULL AS valid
    FROM (SELECT * REPLACE ({_INTEGER.format("id")} AS id, {_NAME} AS name) FROM {records})"""


def typed_students(records: str) -> str:
    """Return SQL that casts raw student records to their column types and adds a ``valid`` flag."""
    return f"""
    SELECT *, id IS NOT NULL AND birthday IS NOT NULL AND name IS NOT NULL AND room IS NOT NULL
              AND sex IS NOT NULL AS valid
    FROM (SELECT * REPLACE ({_INTEGER.format("id")} AS id, {_BIRTHDAY} AS birthday, {_NAME} AS name,
                            {_INTEGER.format("room")} AS room, {_SEX} AS sex)
          FROM {records})"""


def with_age_columns(students: str, as_of: str = REPORT_TIMESTAMP) -> str:
    """Return a subquery that adds ``years``, ``months``, ``days`` and ``fractional_age`` to ``students``."""
    return f"""(
    SELECT *, years + months / 12 + days / 365.25 AS fractional_age
    FROM (SELECT *, year(age({as_of}, birthday))::INT AS years, month(age({as_of}, birthday))::INT AS months,
                 day(age({as_of}, birthday))::INT AS days
          FROM {students}))"""


def summary(rooms: str, students: str, as_of: str = REPORT_TIMESTAMP) -> str:
    """Return the room summary subquery.

    The mean is rounded with integer arithmetic because DuckDB rounds the double 1.005 down.
    """
    return f"""(
    SELECT r.id, r.name, count(s.id) AS students, count(DISTINCT sex) AS sexes,
           min(years) AS min_age, max(years) AS max_age,
           (sign(sum(years)) * ((200 * abs(sum(years)) + count(s.id)) // (2 * nullif(count(s.id), 0))))::DOUBLE / 100
               AS average_age,
           round(max(fractional_age) - min(fractional_age), 2) AS age_difference
    FROM {rooms} r LEFT JOIN {with_age_columns(students, as_of)} s ON s.room = r.id
    GROUP BY r.id, r.name)"""


def reports(rooms: str, students: str, as_of: str = REPORT_TIMESTAMP) -> str:
    """Return a subquery that unions all four reports.

    Its columns are ``report, row_no, id, name``, plus each report's third column as a number (``value``),
    as a string (``text``) and by name (``tag``).
    """
    return f"""(
    WITH figures AS {summary(rooms, students, as_of)}
    SELECT 1 AS report, row_number() OVER (ORDER BY id) AS row_no, id, name,
           students::DOUBLE AS value, students::VARCHAR AS text, 'count' AS tag
    FROM figures
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY average_age NULLS LAST, id) AS row_no, id, name,
           average_age, coalesce(average_age::DECIMAL(10, 2)::VARCHAR, 'None'), 'average_age'
    FROM figures QUALIFY row_no <= 5
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY age_difference DESC, id) AS row_no, id, name,
           age_difference, age_difference::DECIMAL(10, 2)::VARCHAR, 'age_difference'
    FROM figures WHERE students > 0 QUALIFY row_no <= 5
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY id), id, name, NULL, NULL, NULL FROM figures WHERE sexes > 1)"""


def roster(rooms: str, students: str) -> str:
    """Return a subquery that left joins rooms to their students."""
    return f"""(
    SELECT r.id AS room_id, r.name AS room_name, s.id AS student_id, s.name AS student_name, birthday, sex
    FROM {rooms} r LEFT JOIN {students} s ON s.room = r.id)"""


def _strip_invalid_xml_chars(expr: str) -> str:
    """Return SQL that removes characters not allowed in XML from ``expr``."""
    return rf"regexp_replace({expr}, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', '', 'g')"


def xml_round_trip(expr: str) -> str:
    """Return SQL for the value of ``expr`` after it is written to XML and read back."""
    return (
        f"trim({_strip_invalid_xml_chars(expr)}, ' ' || chr(9) || chr(10) || chr(13))"
    )


def xml_escaped(expr: str) -> str:
    """Return SQL that strips invalid characters from ``expr`` and escapes it for XML."""
    return f"replace(replace(replace({_strip_invalid_xml_chars(expr)}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def xml_element(column: str) -> str:
    """Return SQL that serializes a non-null column as an XML element."""
    escaped = xml_escaped(f"{column}::VARCHAR")
    return f"if({escaped} = '', '<{column} />', '<{column}>' || {escaped} || '</{column}>')"


def _file_tables(table_name: str, keys: tuple[str, ...]) -> str:
    """Return the CTEs ``<table_name>_readable``, ``<table_name>_objects`` and ``<table_name>_texts``.

    DuckDB's JSON parser accepts trailing commas and NaN, so a regex checks for them outside string literals.
    """
    fields = ", ".join(f"texts[list_position(keys, '{key}')] AS {key}" for key in keys)
    return rf"""
    {table_name}_readable AS (
        SELECT * FROM {table_name}_files
        WHERE CASE WHEN json_valid(body)
                   THEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'),
                                               '(?i),\s*[\]}}]|nan|inf') END),
    {table_name}_objects AS (
        SELECT file_id, received_at, record_no, list_reverse(json_keys(object)) AS keys,
               list_reverse(json_extract_string(object, '$.*')) AS texts,
               list_reverse(json_type(object, '$.*')) AS types
        FROM (SELECT file_id, received_at, unnest(json_extract(body, '$[*]')) AS object,
                     unnest(range(1, json_array_length(body)::BIGINT + 1)) AS record_no
              FROM {table_name}_readable)),
    {table_name}_texts AS (SELECT file_id, record_no, {fields} FROM {table_name}_objects)"""


# CTEs for the input files, their typed records, and the tables after a standard load.
FILE_TABLES = f"""
    {_file_tables("room", ("id", "name"))},
    {_file_tables("student", ("birthday", "id", "name", "room", "sex"))},
    room_records AS ({typed_rooms("room_texts")}),
    student_records AS ({typed_students("student_texts")}),
    loaded_room AS (
        SELECT id, name FROM room
        UNION ALL
        SELECT id, name FROM room_records WHERE valid AND id NOT IN (SELECT id FROM room)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1),
    new_student AS (
        SELECT * FROM student_records
        WHERE valid AND id NOT IN (SELECT id FROM student) AND room IN (SELECT id FROM loaded_room)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1),
    loaded_student AS (
        SELECT id, birthday, name, room, sex FROM student
        UNION ALL
        SELECT id, birthday, name, room, sex FROM new_student)"""

# CTEs for the typed, deduplicated records of both feeds, and all room ids that are stored or valid in the feed.
FEED_TABLES = f"""
    room_records AS ({typed_rooms("(SELECT DISTINCT * FROM room_feed)")}),
    student_records AS ({typed_students("(SELECT DISTINCT * FROM student_feed)")}),
    valid_room AS (SELECT *, coalesce(sent_at, received_at) AS moment FROM room_records WHERE valid),
    valid_student AS (SELECT *, coalesce(sent_at, received_at) AS moment FROM student_records WHERE valid),
    known_room AS (SELECT id FROM room UNION SELECT id FROM valid_room)"""


def connected_components_sql(edges: str, node_column: str) -> str:
    """Return the final CTE and SELECT of a ``WITH RECURSIVE`` query for connected components of ``edges`` (a, b)."""
    return f"""
    both_ways AS (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}),
    lowest(node, group_id) USING KEY (node) AS (
        SELECT DISTINCT a, a FROM both_ways
        UNION ALL
        SELECT b, min(changed.group_id)
        FROM lowest changed JOIN both_ways ON a = changed.node JOIN recurring.lowest known ON known.node = b
        WHERE changed.group_id < known.group_id
        GROUP BY b)
    SELECT node AS {node_column}, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest"""
