-- Pooled shares of each external zone in the block's inflow and outflow.
WITH d AS (SELECT DISTINCT * FROM od_history
           WHERE year BETWEEN 2014 AND 2022 AND value IS NOT NULL),
     s AS (SELECT age, sex,
                  sum(value) FILTER (WHERE destination = 'X90000001') AS in1,
                  sum(value) FILTER (WHERE destination = 'X90000002') AS in2,
                  sum(value) FILTER (WHERE origin = 'X90000001') AS out1,
                  sum(value) FILTER (WHERE origin = 'X90000002') AS out2
           FROM d GROUP BY age, sex),
     t AS (SELECT *, coalesce(in1, 0) + coalesce(in2, 0) AS tin,
                     coalesce(out1, 0) + coalesce(out2, 0) AS tout FROM s)
SELECT age, sex, 'X90000001' AS zone,
       CASE WHEN tin = 0 THEN 0.5 ELSE coalesce(in1, 0) / tin END AS in_share,
       CASE WHEN tout = 0 THEN 0.5 ELSE coalesce(out1, 0) / tout END AS out_share
FROM t
UNION ALL
SELECT age, sex, 'X90000002',
       CASE WHEN tin = 0 THEN 0.5 ELSE coalesce(in2, 0) / tin END,
       CASE WHEN tout = 0 THEN 0.5 ELSE coalesce(out2, 0) / tout END
FROM t
