-- Seed of the smoothed profile: per observed cell, the mean of its distinct
-- 2018-2020 rows, 0.01 when one of them is null.
SELECT origin, destination, age, sex,
       coalesce(CASE WHEN count(value) = count(*) THEN avg(value) END, 0.01) AS value
FROM (SELECT DISTINCT * FROM od_history WHERE year BETWEEN 2018 AND 2020)
GROUP BY origin, destination, age, sex
