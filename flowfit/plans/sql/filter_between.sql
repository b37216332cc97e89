-- History rows of 2014-2022.
SELECT origin, destination, age, sex, year, value
FROM od_history
WHERE year BETWEEN 2014 AND 2022
