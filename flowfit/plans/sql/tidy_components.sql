-- The wide release as long rows with labelled sex and a source tag.
SELECT ladcode21 AS zone, ladname21 AS zone_name, geography, country, age,
       CASE sex WHEN 1 THEN 'female' WHEN 2 THEN 'male' ELSE CAST(sex AS VARCHAR) END AS sex,
       TRY_CAST(right(measure, 4) AS INTEGER) AS year,
       left(measure, length(measure) - 5) AS component,
       CAST(value AS DOUBLE) AS value, 'mid-2021 release' AS source
FROM (SELECT * FROM components_wide UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (ladcode21, ladname21, geography, country, sex, age)))))
