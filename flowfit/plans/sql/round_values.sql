-- Rounding family of each distinct non-null flow.
SELECT origin, destination, age, sex, year, value,
       round_even(value, 0) AS rounded,
       CAST(floor(value) AS BIGINT) AS floor_value,
       CAST(ceil(value) AS BIGINT) AS ceil_value,
       value - floor(value) AS remainder,
       abs(value) AS abs_value,
       CAST(sign(value) AS INTEGER) AS sign
FROM (SELECT DISTINCT * FROM od_history WHERE value IS NOT NULL)
