-- Net flows summed per stratum and year, null if any input is null.
SELECT age, sex, year, CASE WHEN count(value) = count(*) THEN sum(value) END AS total
FROM components
WHERE component = 'internal_net'
GROUP BY age, sex, year
