-- Measure names of the wide release split into component and year.
SELECT measure, left(measure, length(measure) - 5) AS component,
       TRY_CAST(right(measure, 4) AS INTEGER) AS year
FROM (SELECT DISTINCT measure
      FROM (SELECT * FROM components_wide UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (ladcode21, ladname21, geography, country, sex, age))))))
