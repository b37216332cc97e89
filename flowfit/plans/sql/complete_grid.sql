-- Every zone x age x sex x year of the inflow rows, 0 where absent or null.
WITH d AS (SELECT DISTINCT zone, age, sex, year, value FROM components WHERE component = 'internal_in')
SELECT z.zone, a.age, s.sex, y.year, coalesce(d.value, 0.0) AS value
FROM (SELECT DISTINCT zone FROM d) z
CROSS JOIN (SELECT DISTINCT age FROM d) a
CROSS JOIN (SELECT DISTINCT sex FROM d) s
CROSS JOIN (SELECT DISTINCT year FROM d) y
LEFT JOIN d ON d.zone = z.zone AND d.age = a.age AND d.sex = s.sex AND d.year = y.year
