-- History rows of 2019 for sex 'female'.
SELECT origin, destination, age, sex, year, value
FROM od_history
WHERE year = 2019 AND sex = 'female'
