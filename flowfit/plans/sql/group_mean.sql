-- 2018-2020 mean flow per cell, null if any input is null, and its years.
SELECT origin, destination, age, sex,
       CASE WHEN count(value) = count(*) THEN avg(value) END AS mean_value,
       CAST(count(DISTINCT year) AS BIGINT) AS years
FROM od_history
WHERE year BETWEEN 2018 AND 2020
GROUP BY origin, destination, age, sex
