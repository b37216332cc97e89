-- Component rows that are inflows or outflows.
SELECT zone, zone_name, age, sex, year, component, value, source
FROM components
WHERE component IN ('internal_in', 'internal_out')
