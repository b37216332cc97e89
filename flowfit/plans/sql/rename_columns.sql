-- History with origin and destination under their published names.
SELECT origin AS gss_out, destination AS gss_in, age, sex, year, value
FROM od_history
