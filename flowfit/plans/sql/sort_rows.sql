-- 2023 inflow rows numbered in order of sex, age and zone.
SELECT CAST(row_number() OVER (ORDER BY sex, age, zone) AS BIGINT) AS position, zone, age, sex, value
FROM components
WHERE year = 2023 AND component = 'internal_in'
