-- The 2022 history rows, as published and read back.
SELECT origin, destination, age, sex, value, year FROM od_history WHERE year = 2022
