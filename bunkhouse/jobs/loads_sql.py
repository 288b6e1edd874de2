"""DuckDB reference queries for the load jobs. The until-error load is sequential and has no reference query."""

from bunkhouse.jobs.common_sql import FEED_TABLES, FILE_TABLES, summary

CREATE_TABLES = """
    SELECT 'room' AS table_name, 'id' AS column_name, 1 AS column_no, 'integer' AS kind, count(id) AS filled FROM room
    UNION ALL SELECT 'room', 'name', 2, 'text', count(name) FROM room
    UNION ALL SELECT 'student', 'birthday', 1, 'timestamp', count(birthday) FROM student
    UNION ALL SELECT 'student', 'id', 2, 'integer', count(id) FROM student
    UNION ALL SELECT 'student', 'name', 3, 'text', count(name) FROM student
    UNION ALL SELECT 'student', 'room', 4, 'integer', count(room) FROM student
    UNION ALL SELECT 'student', 'sex', 5, 'text', count(sex) FROM student"""

LOAD_ROOMS = f"WITH {FILE_TABLES} SELECT * FROM loaded_room"

LOAD_STUDENTS = f"WITH {FILE_TABLES} SELECT * FROM loaded_student"


def _file_verdicts(kind: str) -> str:
    return f"""
    {kind}_accepted AS (
        SELECT * FROM {kind}_judged WHERE file_id NOT IN (SELECT file_id FROM {kind}_judged WHERE bad)),
    {kind}_inserted AS (
        SELECT * FROM {kind}_accepted WHERE id NOT IN (SELECT id FROM {kind})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1),
    {kind}_verdicts AS (
        SELECT '{kind}' AS kind, file_id, file_id IN (SELECT file_id FROM {kind}_readable) AS readable,
               (SELECT count(*) FROM {kind}_judged j WHERE j.file_id = f.file_id) AS records,
               (SELECT count(*) FROM {kind}_judged j WHERE j.file_id = f.file_id AND bad) AS bad_records,
               (SELECT count(*) FROM {kind}_inserted i WHERE i.file_id = f.file_id) AS inserted
        FROM {kind}_files f)"""


LOAD_FILES_ALL_OR_NOTHING = f"""
    WITH {FILE_TABLES},
    room_judged AS (SELECT *, NOT valid AS bad FROM room_records),
    {_file_verdicts("room")},
    student_judged AS (
        SELECT *, NOT valid OR (room NOT IN (SELECT id FROM room UNION SELECT id FROM room_accepted)
                                AND id NOT IN (SELECT id FROM student)
                                AND row_number() OVER (PARTITION BY file_id, id, valid ORDER BY record_no) = 1) AS bad
        FROM student_records),
    {_file_verdicts("student")}
    SELECT kind, file_id,
           CASE WHEN NOT readable THEN 'unreadable' WHEN bad_records > 0 THEN 'rejected' ELSE 'accepted' END AS status,
           records, bad_records, inserted
    FROM (SELECT * FROM room_verdicts UNION ALL SELECT * FROM student_verdicts)"""


def _outcomes_sql(kind: str, room_exists: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, seq, CASE WHEN valid THEN id END AS id,
           CASE WHEN NOT valid THEN 'invalid'
                WHEN id IN (SELECT id FROM {kind}) THEN 'stored'
                WHEN bool_or(valid AND {room_exists})
                     OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     THEN 'duplicate'
                WHEN NOT {room_exists} THEN 'unknown_room'
                ELSE 'inserted' END AS outcome
    FROM {kind}_records"""


LOAD_FEED_WITH_QUARANTINE = f"""
    WITH {FEED_TABLES}
    {_outcomes_sql("room", "true")}
    UNION ALL
    {_outcomes_sql("student", "(room IN (SELECT id FROM known_room))")}"""

RETRY_QUARANTINED_STUDENTS = f"""
    WITH {FEED_TABLES},
    first_try AS ({_outcomes_sql("student", "(room IN (SELECT id FROM room))")}),
    retried AS (
        SELECT *, room IN (SELECT id FROM known_room) AS has_room FROM valid_student
        WHERE seq IN (SELECT seq FROM first_try WHERE outcome = 'unknown_room'))
    SELECT seq, id, room,
           CASE WHEN id IN (SELECT id FROM first_try WHERE outcome = 'inserted') THEN 'stored'
                WHEN seq > min(seq) FILTER (has_room) OVER (PARTITION BY id) THEN 'duplicate'
                WHEN has_room THEN 'inserted' ELSE 'unknown_room' END AS outcome
    FROM retried"""

DAILY_LOADS_WITH_RETRY = f"""
    WITH {FEED_TABLES},
    ready AS (
        SELECT id, seq, room, received_at::DATE AS own_date,
               CASE WHEN room IN (SELECT id FROM room) THEN own_date
                    ELSE greatest(own_date, (SELECT min(r.received_at)::DATE FROM valid_room r WHERE r.id = s.room))
               END AS load_date
        FROM valid_student s
        WHERE room IN (SELECT id FROM known_room) AND id NOT IN (SELECT id FROM student))
    SELECT id, seq, room, load_date, (load_date - own_date)::INT AS waited_days
    FROM ready QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date, seq) = 1"""

UPSERT_STUDENTS = f"""
    WITH {FEED_TABLES},
    latest AS (
        SELECT id, birthday, name, room, sex FROM valid_student WHERE room IN (SELECT id FROM known_room)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY moment DESC, seq DESC) = 1)
    SELECT id, birthday, name, room, sex, 'unchanged' AS action FROM student WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT l.*, CASE WHEN s.id IS NULL THEN 'inserted'
                     WHEN (l.birthday, l.name, l.room, l.sex) = (s.birthday, s.name, s.room, s.sex) THEN 'unchanged'
                     ELSE 'updated' END
    FROM latest l LEFT JOIN student s ON s.id = l.id"""

LOAD_IMPACT_PREVIEW = f"""
    WITH {FILE_TABLES}
    SELECT a.id, a.name, a.id NOT IN (SELECT id FROM room) AS is_new, b.students AS count_before,
           a.students AS count_after, b.sexes > 1 AS mixed_before, a.sexes > 1 AS mixed_after
    FROM {summary("loaded_room", "loaded_student")} a JOIN {summary("loaded_room", "student")} b ON a.id = b.id
    WHERE a.id NOT IN (SELECT id FROM room) OR a.students > b.students"""

_IN_SEPTEMBER = "date_trunc('month', received_at) = DATE '2023-09-01'"

WITHDRAW_LOADED_FILES = f"""
    WITH {FILE_TABLES},
    kept_room AS (
        SELECT id, name FROM room_records
        WHERE valid AND file_id NOT IN (SELECT file_id FROM room_files WHERE {_IN_SEPTEMBER})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1),
    kept_student AS (
        SELECT id, birthday, name, room, sex FROM student_records
        WHERE valid AND file_id NOT IN (SELECT file_id FROM student_files WHERE {_IN_SEPTEMBER})
              AND room IN (SELECT id FROM room UNION SELECT id FROM kept_room)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1)
    SELECT 'student' AS kind, l.id, k.birthday, k.name, k.room, k.sex,
           CASE WHEN k.id IS NULL THEN 'removed'
                WHEN (k.birthday, k.name, k.room, k.sex) = (l.birthday, l.name, l.room, l.sex) THEN 'unchanged'
                ELSE 'changed' END AS action
    FROM new_student l LEFT JOIN kept_student k ON k.id = l.id
    UNION ALL
    SELECT 'room', l.id, NULL, k.name, NULL, NULL,
           CASE WHEN k.id IS NULL THEN 'removed' WHEN k.name = l.name THEN 'unchanged' ELSE 'changed' END
    FROM loaded_room l LEFT JOIN kept_room k ON k.id = l.id WHERE l.id NOT IN (SELECT id FROM room)"""

DELETE_STUDENTS_AND_ROOMS = f"""
    WITH {FEED_TABLES},
    staying AS (
        SELECT room AS id, count(*) AS occupants FROM student
        WHERE id NOT IN (SELECT id FROM valid_student) AND room IN (SELECT id FROM room) GROUP BY room)
    SELECT DISTINCT 'room' AS kind, id,
           CASE WHEN id NOT IN (SELECT id FROM room) THEN 'not_found'
                WHEN occupants > 0 THEN 'occupied' ELSE 'deleted' END AS outcome, occupants
    FROM valid_room LEFT JOIN staying USING (id)
    UNION
    SELECT 'student', id, if(id IN (SELECT id FROM student), 'deleted', 'not_found'), NULL FROM valid_student"""
