-- Net flow the external block must carry in 2023, per stratum.
SELECT age, sex, 2023 AS year, -sum(value) AS target_net
FROM (SELECT DISTINCT * FROM components
      WHERE year = 2023 AND component = 'internal_net' AND value IS NOT NULL
        AND zone NOT IN ('X90000001', 'X90000002'))
GROUP BY age, sex
