-- Every measure column of the wide release as (measure, value) rows, nulls kept.
SELECT ladcode21, ladname21, geography, country, sex, age, measure, CAST(value AS DOUBLE) AS value
FROM (SELECT * FROM components_wide UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (ladcode21, ladname21, geography, country, sex, age)))))
