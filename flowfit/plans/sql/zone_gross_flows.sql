-- Gross inflow, outflow and net of every zone per age, sex and year.
WITH d AS (SELECT DISTINCT * FROM od_history WHERE value IS NOT NULL),
     legs AS (SELECT destination AS zone, age, sex, year, value AS inflow, 0.0 AS outflow FROM d
              UNION ALL
              SELECT origin, age, sex, year, 0.0, value FROM d)
SELECT zone, age, sex, year, sum(inflow) AS inflow, sum(outflow) AS outflow,
       sum(inflow) - sum(outflow) AS net
FROM legs GROUP BY zone, age, sex, year
