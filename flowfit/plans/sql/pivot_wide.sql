-- Per stratum, summed 2014-2022 inflow of each external zone as a column.
SELECT age, sex,
       sum(value) FILTER (WHERE destination = 'X90000001') AS X90000001,
       sum(value) FILTER (WHERE destination = 'X90000002') AS X90000002
FROM (SELECT DISTINCT * FROM od_history
      WHERE year BETWEEN 2014 AND 2022 AND value IS NOT NULL
        AND destination IN ('X90000001', 'X90000002'))
GROUP BY age, sex
