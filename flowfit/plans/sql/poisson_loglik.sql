-- Poisson log-likelihood of each distinct flow's rounded count at the flow.
WITH d AS (SELECT DISTINCT * FROM od_history WHERE value IS NOT NULL),
     k AS (SELECT *, CAST(round_even(value, 0) AS BIGINT) AS k FROM d)
SELECT origin, destination, age, sex, year, k, value AS rate,
       CASE WHEN k < 0 THEN CAST('-inf' AS DOUBLE)
            WHEN value = 0 THEN CASE WHEN k = 0 THEN 0.0 ELSE CAST('-inf' AS DOUBLE) END
            ELSE k * ln(value) - value - lgamma(k + 1) END AS loglik
FROM k
