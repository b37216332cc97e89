-- Each distinct 2022 flow's share of its stratum total.
WITH d AS (SELECT DISTINCT origin, destination, age, sex, value FROM od_history
           WHERE year = 2022 AND value IS NOT NULL),
     t AS (SELECT age, sex, sum(value) AS stratum_total FROM d GROUP BY age, sex)
SELECT d.origin, d.destination, d.age, d.sex, d.value, t.stratum_total,
       CASE WHEN t.stratum_total <> 0 THEN d.value / t.stratum_total END AS share
FROM d JOIN t ON d.age = t.age AND d.sex = t.sex
