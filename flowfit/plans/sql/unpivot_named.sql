-- The three 2021 internal flow columns as (component, value) rows.
SELECT ladcode21, sex, age, regexp_replace(component, '_2021$', '') AS component,
       CAST(value AS DOUBLE) AS value
FROM (SELECT * FROM (SELECT ladcode21, sex, age, internal_in_2021, internal_out_2021,
                                    internal_net_2021 FROM components_wide) AS src UNPIVOT INCLUDE NULLS (value FOR component IN (internal_in_2021, internal_out_2021, internal_net_2021)))
