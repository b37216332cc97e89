-- Strata present in the history.
SELECT DISTINCT age, sex FROM od_history
