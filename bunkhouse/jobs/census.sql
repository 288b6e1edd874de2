-- A census of the stored tables. Every statement gives a label and a total.

SELECT sex, count(*) AS students
FROM student
GROUP BY sex
ORDER BY sex;

SELECT age, count(*) AS students
FROM (SELECT age_years(birthday) AS age FROM student)
GROUP BY age
ORDER BY age;

-- A blank statement takes no number.
;

SELECT room AS crowded_room, count(*) AS students
FROM student
GROUP BY room
HAVING count(*) > 10
ORDER BY crowded_room;

SELECT id AS repeated_id, count(*) AS copies
FROM student
GROUP BY id
HAVING count(*) > 1
ORDER BY repeated_id;

SELECT 'empty' AS kind, count(*) AS rooms
FROM room
LEFT ANTI JOIN (SELECT DISTINCT room AS id FROM student) USING (id);
