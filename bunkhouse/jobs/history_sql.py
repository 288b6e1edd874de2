"""DuckDB reference queries for the history jobs."""

from bunkhouse.jobs.common_sql import FEED_TABLES, connected_components_sql

SKIPPED_CHANGES = f"""
    WITH {FEED_TABLES},
    kept AS (SELECT * FROM (SELECT * FROM student UNION ALL BY NAME SELECT * FROM valid_student)
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) = 1)
    SELECT r.seq, r.id, k.seq AS kept_seq, r.birthday <> k.birthday AS birthday_differs,
           r.name <> k.name AS name_differs, r.room <> k.room AS room_differs, r.sex <> k.sex AS sex_differs
    FROM valid_student r JOIN kept k ON k.id = r.id
    WHERE birthday_differs OR name_differs OR room_differs OR sex_differs"""

_STAYS = f"""
    {FEED_TABLES},
    starts AS (SELECT * FROM (SELECT id, room FROM student UNION ALL BY NAME SELECT * FROM valid_student)
               QUALIFY room IS DISTINCT FROM lag(room) OVER (PARTITION BY id ORDER BY moment NULLS FIRST, seq)),
    stays AS (SELECT id, row_number() OVER w AS stay_no, room, moment AS valid_from, lead(moment) OVER w AS valid_to
              FROM starts WINDOW w AS (PARTITION BY id ORDER BY moment NULLS FIRST, seq))"""

STUDENT_ROOM_HISTORY = f"WITH {_STAYS} SELECT * FROM stays"

OCCUPANCY_OVER_TIME = f"""
    WITH {_STAYS},
    days AS (SELECT room, valid_from::DATE AS move_date FROM stays UNION SELECT room, valid_to::DATE FROM stays)
    SELECT room, move_date, count(*) FILTER (valid_from::DATE = move_date) AS moved_in,
           count(*) FILTER (valid_to::DATE = move_date) AS moved_out,
           count(*) FILTER ((valid_from IS NULL OR valid_from::DATE <= move_date)
                            AND (valid_to IS NULL OR valid_to::DATE > move_date)) AS occupants
    FROM days JOIN stays USING (room) WHERE move_date IS NOT NULL GROUP BY room, move_date"""

LINKED_ROOM_GROUPS = f"""
    WITH RECURSIVE {FEED_TABLES},
    seen AS (SELECT id, room FROM student UNION SELECT id, room FROM valid_student),
    links AS (SELECT DISTINCT x.room AS a, y.room AS b FROM seen x JOIN seen y ON x.id = y.id AND x.room < y.room),
    {connected_components_sql("links", "room")}"""
