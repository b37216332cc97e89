-- The distinct rows of the history.
SELECT DISTINCT origin, destination, age, sex, year, value FROM od_history
