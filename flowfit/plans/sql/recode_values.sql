-- Sex codes with their labels.
SELECT ladcode21, sex, age,
       CASE sex WHEN 1 THEN 'female' WHEN 2 THEN 'male' ELSE CAST(sex AS VARCHAR) END AS sex_label
FROM components_wide
