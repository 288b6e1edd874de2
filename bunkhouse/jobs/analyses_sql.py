"""DuckDB reference queries for the analysis jobs. Some use all-pairs self-joins, so run them only on test data."""

from bunkhouse.jobs.common_sql import (
    with_age_columns,
    connected_components_sql,
    summary,
)

ROOM_RANKINGS = f"""
    SELECT id, students, average_age, age_difference, rank() OVER (ORDER BY students DESC) AS size_rank,
           rank() OVER (ORDER BY average_age) AS youth_rank, rank() OVER (ORDER BY age_difference DESC) AS gap_rank
    FROM {summary("room", "student")} WHERE students > 0"""

OCCUPANCY_DISTRIBUTION = f"""
    SELECT *, sum(students) OVER (ORDER BY room_size) / nullif(sum(students) OVER (), 0) AS cumulative_share
    FROM (SELECT s.students AS room_size, count(*) AS rooms, count(*) FILTER (sexes > 1) AS mixed_rooms,
                 s.students * count(*) AS students
          FROM {summary("room", "student")} s GROUP BY s.students)"""

AGE_SEX_TOTALS = f"""
    WITH s AS {with_age_columns("student")}
    SELECT 'age_sex' AS level, years AS age, sex, count(*) AS students, count(DISTINCT room) AS rooms
    FROM s GROUP BY years, sex
    UNION ALL SELECT 'age', years, NULL, count(*), count(DISTINCT room) FROM s GROUP BY years
    UNION ALL SELECT 'sex', NULL, sex, count(*), count(DISTINCT room) FROM s GROUP BY sex
    UNION ALL SELECT 'all', NULL, NULL, count(*), count(DISTINCT room) FROM s HAVING count(*) > 0"""

ROOM_OLDEST_AND_YOUNGEST = """
    SELECT room, first(id ORDER BY birthday, id) AS oldest_id, first(name ORDER BY birthday, id) AS oldest_name,
           first(id ORDER BY birthday DESC, id) AS youngest_id, first(name ORDER BY birthday DESC, id) AS youngest_name,
           (max(birthday)::DATE - min(birthday)::DATE)::INT AS gap_days
    FROM student GROUP BY room"""

AGE_OUTLIERS_IN_ROOMS = f"""
    SELECT id, room, years AS age, median(years) OVER (PARTITION BY room) AS median_age
    FROM {with_age_columns("student")} QUALIFY count(*) OVER (PARTITION BY room) >= 3 AND abs(years - median_age) > 10"""

MIXED_ROOM_MINORITIES = """
    WITH majority AS (
        SELECT room, sex AS majority_sex, count(*) AS majority_count FROM student GROUP BY room, sex
        QUALIFY row_number() OVER (PARTITION BY room ORDER BY count(*) DESC, sex) = 1)
    SELECT id, room, sex, majority_sex, majority_count FROM student JOIN majority USING (room)
    WHERE sex <> majority_sex"""

ROOMMATE_AGE_GAPS = """
    SELECT room, count(*) AS pairs, count(*) FILTER (gap <= 365) AS close_pairs, avg(gap) AS mean_gap_days
    FROM (SELECT a.room, abs(a.birthday::DATE - b.birthday::DATE) AS gap
          FROM student a JOIN student b ON a.room = b.room AND a.id < b.id)
    GROUP BY room"""

# DuckDB's levenshtein counts bytes, so the check for edit distance <= 1 is implemented manually on code points.
DUPLICATE_STUDENT_GROUPS = f"""
    WITH RECURSIVE
    person AS (SELECT id, birthday::DATE AS born, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS name
               FROM student WHERE trim(name, ' ') <> ''),
    links AS (
        SELECT x.id AS a, y.id AS b FROM person x JOIN person y ON x.born = y.born AND x.id <> y.id
        WHERE length(x.name) - length(y.name) IN (0, 1)
          AND list_bool_or(list_transform(range(length(x.name)), lambda i:
                  left(x.name, i) = left(y.name, i)
                  AND right(x.name, length(x.name) - i - 1) = right(y.name, length(x.name) - i - 1)))),
    {connected_components_sql("links", "id")}"""
