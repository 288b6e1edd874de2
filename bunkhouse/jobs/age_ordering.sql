-- All students, oldest first. Spark sorts by a function of its own SQL only once that is a column.
SELECT id, extract(YEAR FROM age) AS years, extract(MONTH FROM age) AS months, extract(DAY FROM age) AS days
FROM (SELECT id, age(birthday) AS age, age_length(birthday) AS length FROM student)
ORDER BY length DESC, id;

-- The greatest age in each room. Of 5 months 30 days and 6 months, which are equally long, it is the latter.
SELECT room, oldest.years, oldest.months, -oldest.fewer_days AS days
FROM (
    SELECT room, max(struct(length, -extract(DAY FROM age) AS fewer_days,
                            extract(YEAR FROM age) AS years, extract(MONTH FROM age) AS months)) AS oldest
    FROM (SELECT room, age(birthday) AS age, age_length(birthday) AS length FROM student)
    GROUP BY room
)
ORDER BY room;

-- The students who are at least 21 years and 6 months old.
SELECT id, extract(YEAR FROM age) AS years, extract(MONTH FROM age) AS months, extract(DAY FROM age) AS days
FROM (SELECT id, age(birthday) AS age FROM student WHERE age_length(birthday) >= length_of(21, 6))
ORDER BY id;
