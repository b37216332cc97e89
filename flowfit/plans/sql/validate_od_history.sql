-- Quality of the raw history per year.
WITH c AS (SELECT origin, destination, age, sex, year, value, count(*) AS n
           FROM od_history GROUP BY ALL)
SELECT year, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS zero_values,
       CAST(count(*) FILTER (WHERE value < 0) AS BIGINT) AS negative_values,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND value <> floor(value)) AS BIGINT)
         AS fractional_values,
       CAST(count(*) FILTER (WHERE origin = destination) AS BIGINT) AS self_flows,
       CAST(count(*) FILTER (WHERE origin IN ('X90000001', 'X90000002')
                               OR destination IN ('X90000001', 'X90000002')) AS BIGINT) AS external_rows
FROM c GROUP BY year
