-- Each stratum's 2023 residual net fanned out to its zones' nets.
WITH net AS (SELECT DISTINCT * FROM components
             WHERE year = 2023 AND component = 'internal_net' AND value IS NOT NULL
               AND zone NOT IN ('X90000001', 'X90000002')),
     l AS (SELECT age, sex, -sum(value) AS target_net FROM net GROUP BY age, sex),
     r AS (SELECT DISTINCT zone, age, sex, value FROM components
           WHERE year = 2023 AND component = 'internal_net')
SELECT l.age, l.sex, r.zone, r.value, l.target_net
FROM l LEFT JOIN r ON l.age = r.age AND l.sex = r.sex
