-- Seed cells and margins of each 2023 stratum on the same zone axes.
WITH RECURSIVE net AS (
  SELECT age, sex, -sum(value) AS target_net
  FROM (SELECT DISTINCT * FROM components
        WHERE year = 2023 AND component = 'internal_net' AND value IS NOT NULL
          AND zone NOT IN ('X90000001', 'X90000002'))
  GROUP BY age, sex),
hist AS (
  SELECT DISTINCT * FROM od_history
  WHERE year BETWEEN 2014 AND 2022 AND value IS NOT NULL),
yearly AS (
  SELECT age, sex, year,
         sum(value) FILTER (WHERE destination IN ('X90000001', 'X90000002')) AS in_y,
         sum(value) FILTER (WHERE origin IN ('X90000001', 'X90000002')) AS out_y
  FROM hist GROUP BY age, sex, year),
base AS (
  SELECT age, sex, coalesce(avg(in_y), 0.0) AS base_in, coalesce(avg(out_y), 0.0) AS base_out
  FROM yearly GROUP BY age, sex),
pooled AS (
  SELECT age, sex,
         sum(value) FILTER (WHERE destination = 'X90000001') AS in1,
         sum(value) FILTER (WHERE destination = 'X90000002') AS in2,
         sum(value) FILTER (WHERE origin = 'X90000001') AS out1,
         sum(value) FILTER (WHERE origin = 'X90000002') AS out2
  FROM hist GROUP BY age, sex),
shares AS (
  SELECT age, sex, 'X90000001' AS zone,
         CASE WHEN coalesce(in1, 0) + coalesce(in2, 0) = 0 THEN 0.5
              ELSE coalesce(in1, 0) / (coalesce(in1, 0) + coalesce(in2, 0)) END AS in_share,
         CASE WHEN coalesce(out1, 0) + coalesce(out2, 0) = 0 THEN 0.5
              ELSE coalesce(out1, 0) / (coalesce(out1, 0) + coalesce(out2, 0)) END AS out_share
  FROM pooled
  UNION ALL
  SELECT age, sex, 'X90000002',
         CASE WHEN coalesce(in1, 0) + coalesce(in2, 0) = 0 THEN 0.5
              ELSE coalesce(in2, 0) / (coalesce(in1, 0) + coalesce(in2, 0)) END,
         CASE WHEN coalesce(out1, 0) + coalesce(out2, 0) = 0 THEN 0.5
              ELSE coalesce(out2, 0) / (coalesce(out1, 0) + coalesce(out2, 0)) END
  FROM pooled),
start AS (
  SELECT n.age, n.sex, abs(coalesce(b.base_in, 0.0)) AS a, abs(coalesce(b.base_out, 0.0)) AS b,
         CAST(round_even(n.target_net, 0) AS BIGINT) AS t
  FROM net n LEFT JOIN base b ON n.age = b.age AND n.sex = b.sex),
steps AS (
  SELECT age, sex, a, b, t, CAST(round_even(a, 0) AS BIGINT) AS i, CAST(round_even(b, 0) AS BIGINT) AS o,
         greatest(abs(t - CAST(round_even(a - b, 0) AS BIGINT)) - 1, 0) AS steps_left
  FROM start
  UNION ALL
  SELECT age, sex, a, b, t,
         CASE WHEN p_in > p_out + 1e-9 THEN i + s ELSE i END,
         CASE WHEN p_in > p_out + 1e-9 THEN o ELSE o - s END,
         steps_left - 1
  FROM (
    SELECT *,
      (CASE WHEN i + s < 0 THEN CAST('-inf' AS DOUBLE)
            WHEN a = 0 THEN CASE WHEN i + s = 0 THEN 0.0 ELSE CAST('-inf' AS DOUBLE) END
            ELSE (i + s) * ln(a) - a - lgamma(i + s + 1) END)
      + (CASE WHEN o < 0 THEN CAST('-inf' AS DOUBLE)
            WHEN b = 0 THEN CASE WHEN o = 0 THEN 0.0 ELSE CAST('-inf' AS DOUBLE) END
            ELSE o * ln(b) - b - lgamma(o + 1) END) AS p_in,
      (CASE WHEN i < 0 THEN CAST('-inf' AS DOUBLE)
            WHEN a = 0 THEN CASE WHEN i = 0 THEN 0.0 ELSE CAST('-inf' AS DOUBLE) END
            ELSE i * ln(a) - a - lgamma(i + 1) END)
      + (CASE WHEN o - s < 0 THEN CAST('-inf' AS DOUBLE)
            WHEN b = 0 THEN CASE WHEN o - s = 0 THEN 0.0 ELSE CAST('-inf' AS DOUBLE) END
            ELSE (o - s) * ln(b) - b - lgamma(o - s + 1) END) AS p_out
    FROM (SELECT *, CAST(sign(t - (i - o)) * ceil(abs(t - (i - o)) / 4.0) AS BIGINT) AS s
          FROM steps WHERE steps_left > 0 AND t - (i - o) <> 0) AS g) AS scored),
gross AS (
  SELECT age, sex, arg_min(i, steps_left) AS inflow, arg_min(o, steps_left) AS outflow,
         arg_min(t - (i - o), steps_left) AS net_gap
  FROM steps GROUP BY age, sex),
apportioned AS (
  SELECT s.zone, g.age, g.sex,
         round_even(g.inflow * s.in_share, 0) AS i, round_even(g.outflow * s.out_share, 0) AS o
  FROM gross g
  JOIN (SELECT * FROM shares) s ON g.age = s.age AND g.sex = s.sex),
ext AS (
  SELECT zone, age, sex, 2023 AS year, 'internal_in' AS component, CAST(i AS DOUBLE) AS value FROM apportioned
  UNION ALL SELECT zone, age, sex, 2023, 'internal_out', CAST(o AS DOUBLE) FROM apportioned
  UNION ALL SELECT zone, age, sex, 2023, 'internal_net', CAST(i - o AS DOUBLE) FROM apportioned),
margins AS (
  SELECT CASE WHEN component = 'internal_in' THEN 'in' ELSE 'out' END AS direction, zone, age, sex,
         coalesce(CAST(trunc(value) AS BIGINT), 0) AS value
  FROM (SELECT DISTINCT zone, age, sex, component, value FROM components
        WHERE year = 2023 AND component IN ('internal_in', 'internal_out')
        UNION ALL
        SELECT zone, age, sex, component, value FROM ext
        WHERE component IN ('internal_in', 'internal_out')) AS m),
build_margins_view AS (SELECT * FROM margins),
seed AS (SELECT origin, destination, age, sex, coalesce(sum(value), 0.0) AS value
              FROM (SELECT DISTINCT * FROM od_history WHERE year BETWEEN 2014 AND 2022)
              GROUP BY origin, destination, age, sex),
     fit_margins AS (SELECT direction, zone, age, sex, CAST(value AS DOUBLE) AS value FROM build_margins_view),
     ms AS (SELECT DISTINCT age, sex FROM fit_margins),
     listed AS (SELECT s.* FROM seed s JOIN ms ON s.age = ms.age AND s.sex = ms.sex),
     o_axis AS (SELECT coalesce(m.zone, s.zone) AS zone, coalesce(m.age, s.age) AS age,
                       coalesce(m.sex, s.sex) AS sex, coalesce(m.value, 0.0) AS value
                FROM (SELECT * FROM fit_margins WHERE direction = 'out') m
                FULL JOIN (SELECT DISTINCT origin AS zone, age, sex FROM listed) s
                  ON m.zone = s.zone AND m.age = s.age AND m.sex = s.sex),
     d_axis AS (SELECT coalesce(m.zone, s.zone) AS zone, coalesce(m.age, s.age) AS age,
                       coalesce(m.sex, s.sex) AS sex, coalesce(m.value, 0.0) AS value
                FROM (SELECT * FROM fit_margins WHERE direction = 'in') m
                FULL JOIN (SELECT DISTINCT destination AS zone, age, sex FROM listed) s
                  ON m.zone = s.zone AND m.age = s.age AND m.sex = s.sex)
SELECT 'cell' AS kind, origin, destination, age, sex, value FROM listed WHERE value > 0
UNION ALL SELECT 'out', zone, NULL, age, sex, value FROM o_axis
UNION ALL SELECT 'in', NULL, zone, age, sex, value FROM d_axis
