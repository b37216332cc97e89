-- Published zone totals against totals implied by the history.
WITH p AS (SELECT zone, age, sex, year,
                  max(value) FILTER (WHERE component = 'internal_in') AS published_in,
                  max(value) FILTER (WHERE component = 'internal_out') AS published_out
           FROM (SELECT DISTINCT * FROM components WHERE component IN ('internal_in', 'internal_out'))
           GROUP BY zone, age, sex, year),
     d AS (SELECT DISTINCT * FROM od_history WHERE value IS NOT NULL),
     h AS (SELECT zone, age, sex, year, sum(i) AS hin, sum(o) AS hout
           FROM (SELECT destination AS zone, age, sex, year, value AS i, 0.0 AS o FROM d
                 UNION ALL SELECT origin, age, sex, year, 0.0, value FROM d)
           GROUP BY zone, age, sex, year)
SELECT p.zone, p.age, p.sex, p.year,
       p.published_in, coalesce(h.hin, 0.0) AS history_in, p.published_in - coalesce(h.hin, 0.0) AS diff_in,
       p.published_out, coalesce(h.hout, 0.0) AS history_out,
       p.published_out - coalesce(h.hout, 0.0) AS diff_out
FROM p LEFT JOIN h ON p.zone = h.zone AND p.age = h.age AND p.sex = h.sex AND p.year = h.year
