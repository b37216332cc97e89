-- Seed of the sparse profile: per observed cell, the sum of its non-null
-- 2014-2022 values over distinct rows.
SELECT origin, destination, age, sex, coalesce(sum(value), 0.0) AS value
FROM (SELECT DISTINCT * FROM od_history WHERE year BETWEEN 2014 AND 2022)
GROUP BY origin, destination, age, sex
