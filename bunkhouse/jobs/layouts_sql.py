"""DuckDB reference queries for the layout jobs, run against the source tables."""

LAYOUT_BY_ROOM = """
    SELECT s.id, birthday, s.name, room, sex, r.name AS room_name FROM student s JOIN room r ON r.id = s.room"""

LAYOUT_BY_BIRTHDAY = (
    "SELECT id, birthday, name, room, sex FROM student WHERE year(birthday) = 2003"
)

LAYOUT_BY_SEX = """
    SELECT sex, count(*) AS students, count(DISTINCT room) AS rooms, min(id) AS first_id, max(id) AS last_id
    FROM student GROUP BY sex"""

LAYOUT_BY_CHOSEN_COLUMNS = """
    SELECT 2 AS request_no, id, birthday, name, room, sex FROM student WHERE name >= 'K' AND name < 'M'
    UNION ALL
    SELECT 3, id, birthday, name, room, sex FROM student
    WHERE sex = 'F' AND birthday >= TIMESTAMP '2001-07-01' AND birthday < TIMESTAMP '2002-07-01'
    UNION ALL
    SELECT 1, id, NULL, name, NULL, NULL FROM room WHERE name IN ('Annex', 'Spare room')"""
