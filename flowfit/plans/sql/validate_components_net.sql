-- Keys whose published net disagrees with inflow - outflow, or lack a component.
WITH d AS (SELECT DISTINCT * FROM components
           WHERE component IN ('internal_in', 'internal_out', 'internal_net')),
     k AS (SELECT zone, age, sex, year,
                  max(value) FILTER (WHERE component = 'internal_in') AS internal_in,
                  max(value) FILTER (WHERE component = 'internal_out') AS internal_out,
                  max(value) FILTER (WHERE component = 'internal_net') AS internal_net
           FROM d GROUP BY zone, age, sex, year),
     f AS (SELECT *, CASE WHEN internal_in IS NULL OR internal_out IS NULL OR internal_net IS NULL
                          THEN 'missing'
                          WHEN abs(internal_net - (internal_in - internal_out)) > 0.001 THEN 'mismatch'
                     END AS issue
           FROM k)
SELECT zone, age, sex, year, internal_in, internal_out, internal_net, issue
FROM f WHERE issue IS NOT NULL
