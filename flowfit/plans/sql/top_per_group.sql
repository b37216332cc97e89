-- Zones with each stratum's largest 2021 outflow, ties kept.
WITH r AS (SELECT ladcode21 AS zone, age,
                  CASE sex WHEN 1 THEN 'female' WHEN 2 THEN 'male' ELSE CAST(sex AS VARCHAR) END AS sex,
                  internal_out_2021 AS value
           FROM components_wide WHERE internal_out_2021 IS NOT NULL),
     m AS (SELECT age, sex, max(value) AS best FROM r GROUP BY age, sex)
SELECT r.zone, r.age, r.sex, r.value
FROM r JOIN m ON r.age = m.age AND r.sex = m.sex
WHERE r.value = m.best
