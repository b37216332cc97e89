-- Mean over years of the external block's yearly inflow and outflow.
WITH d AS (SELECT DISTINCT * FROM od_history
           WHERE year BETWEEN 2014 AND 2022 AND value IS NOT NULL),
     y AS (SELECT age, sex, year,
                  sum(value) FILTER (WHERE destination IN ('X90000001', 'X90000002')) AS in_y,
                  sum(value) FILTER (WHERE origin IN ('X90000001', 'X90000002')) AS out_y
           FROM d GROUP BY age, sex, year)
SELECT age, sex, coalesce(avg(in_y), 0.0) AS base_in, coalesce(avg(out_y), 0.0) AS base_out
FROM y GROUP BY age, sex
