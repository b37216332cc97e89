-- 2014-2022 flows summed per cell, nulls skipped.
SELECT origin, destination, age, sex, coalesce(sum(value), 0.0) AS total
FROM od_history
WHERE year BETWEEN 2014 AND 2022
GROUP BY origin, destination, age, sex
