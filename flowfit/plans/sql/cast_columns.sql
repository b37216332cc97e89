-- Identifiers as text, value truncated toward zero.
SELECT zone, CAST(age AS VARCHAR) AS age, sex, CAST(year AS VARCHAR) AS year, component,
       CAST(trunc(value) AS BIGINT) AS value
FROM components
