-- Distinct 2022 flows rounded to whole numbers per stratum, keeping the total:
-- floors, plus one for the rows with the smallest random keys -ln(u)/remainder.
WITH d AS (SELECT DISTINCT origin, destination, age, sex, value AS v
           FROM od_history WHERE year = 2022 AND value IS NOT NULL),
     x AS (SELECT *, CASE WHEN abs(v - round_even(v, 0)) <= 1e-6 THEN round_even(v, 0) ELSE v END AS x FROM d),
     fr AS (SELECT *, CAST(floor(x) AS BIGINT) AS f, x - floor(x) AS r FROM x),
     keyed AS (
       SELECT *, CASE WHEN r > 0 THEN ln(-ln(
                   (CAST(('0x' || substr(md5('42|' || origin || '|' || destination || '|'
                                               || CAST(age AS VARCHAR) || '|' || sex), 1, 13)) AS BIGINT) + 0.5)
                   / 4503599627370496.0)) - ln(r) END AS lk
       FROM fr),
     total AS (SELECT age, sex, sum(CAST(r AS DECIMAL(38, 18))) AS s FROM keyed GROUP BY age, sex),
     need AS (SELECT age, sex,
                     CAST(CASE WHEN s - floor(s) > 0.5 THEN floor(s) + 1
                               WHEN s - floor(s) < 0.5 THEN floor(s)
                               WHEN floor(s) % 2 = 0 THEN floor(s) ELSE floor(s) + 1 END AS BIGINT) AS need
              FROM total),
     ranked AS (
       SELECT k.*, n.need,
              row_number() OVER (PARTITION BY k.age, k.sex, k.r > 0
                                 ORDER BY k.lk, k.origin, k.destination, k.age, k.sex) AS rk
       FROM keyed k JOIN need n ON k.age = n.age AND k.sex = n.sex),
     bumped AS (SELECT *, CASE WHEN r > 0 AND rk <= need THEN 1 ELSE 0 END AS bump FROM ranked)
SELECT origin, destination, age, sex, CAST(f + bump AS DOUBLE) AS value
FROM bumped
