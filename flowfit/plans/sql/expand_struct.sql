-- Per stratum, the external block's 2014-2022 inflow and outflow.
SELECT age, sex,
       coalesce(sum(value) FILTER (WHERE destination IN ('X90000001', 'X90000002')), 0) AS inflow,
       coalesce(sum(value) FILTER (WHERE origin IN ('X90000001', 'X90000002')), 0) AS outflow
FROM (SELECT DISTINCT * FROM od_history
      WHERE year BETWEEN 2014 AND 2022 AND value IS NOT NULL)
GROUP BY age, sex
