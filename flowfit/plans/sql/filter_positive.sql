-- History rows with a strictly positive value (NaN excluded).
SELECT origin, destination, age, sex, year, value
FROM od_history
WHERE value > 0 AND NOT isnan(value)
