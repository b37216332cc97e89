-- The saved or rebuilt seed equals the sparse seed of 2014-2022.
SELECT origin, destination, age, sex, coalesce(sum(value), 0.0) AS value
FROM (SELECT DISTINCT * FROM od_history WHERE year BETWEEN 2014 AND 2022)
GROUP BY origin, destination, age, sex
