-- History with chained derived columns.
SELECT origin, destination, age, sex, year, value,
       value * 5 AS scaled,
       CAST(floor(value * 5) AS BIGINT) AS whole,
       value * 5 - floor(value * 5) AS remainder,
       'history' AS label
FROM od_history
