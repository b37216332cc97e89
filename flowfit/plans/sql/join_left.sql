-- 2023 inflows with the matching outflows.
WITH l AS (SELECT DISTINCT zone, age, sex, value AS internal_in FROM components
           WHERE year = 2023 AND component = 'internal_in'),
     r AS (SELECT DISTINCT zone, age, sex, value AS internal_out FROM components
           WHERE year = 2023 AND component = 'internal_out')
SELECT l.zone, l.age, l.sex, l.internal_in, r.internal_out
FROM l LEFT JOIN r ON l.zone = r.zone AND l.age = r.age AND l.sex = r.sex
