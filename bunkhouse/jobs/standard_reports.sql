-- The four standard reports in Spark SQL, as a starting point for a script of your own.
-- Each reduces the students to one row per room before it joins, so a very large room does no harm.

SELECT id, name, coalesce(students, 0) AS count
FROM room
LEFT JOIN (SELECT room AS id, count(*) AS students FROM student GROUP BY room) USING (id)
ORDER BY id;

WITH ages AS (SELECT room AS id, CAST(extract(YEAR FROM age(birthday)) AS DECIMAL(24, 14)) AS years FROM student)
SELECT id, name, average_age
FROM room
LEFT JOIN (SELECT id, round(avg(years), 2) AS average_age FROM ages GROUP BY id) USING (id)
ORDER BY average_age NULLS LAST, id
LIMIT 5;

WITH ages AS (SELECT room AS id, age_fractional(birthday) AS years FROM student)
SELECT id, name, age_difference
FROM room
JOIN (SELECT id, CAST(max(years) - min(years) AS DECIMAL(10, 2)) AS age_difference FROM ages GROUP BY id) USING (id)
ORDER BY age_difference DESC, id
LIMIT 5;

SELECT id, name
FROM room
LEFT SEMI JOIN (SELECT room AS id FROM student GROUP BY room HAVING count(DISTINCT sex) > 1) USING (id)
ORDER BY id;
