-- Components without their name and source columns.
SELECT zone, age, sex, year, component, value
FROM components
