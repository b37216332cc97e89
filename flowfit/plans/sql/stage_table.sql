-- The 2023 rows of the components table.
SELECT zone, zone_name, age, sex, year, component, value, source
FROM components WHERE year = 2023
