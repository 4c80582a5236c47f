-- Twenty equal-width cycle-time bins between the minimum and maximum.
WITH v AS (
  SELECT f.cycle_time_seconds::DOUBLE AS x
  FROM production_facts f
  JOIN machine_registry m ON f.machine_id = m.machine_id
  JOIN calendar_days d ON f.date_id = d.date_id
  WHERE f.cycle_time_seconds IS NOT NULL
),
raw AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n FROM v),
b AS (
  SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM raw WHERE n > 0
),
p AS (SELECT lo, hi, (hi - lo) / 20 AS width, 20.0::DOUBLE / (hi - lo) AS norm FROM b),
k0 AS (
  SELECT x, lo, hi, width, least(CAST(floor((x - lo) * norm) AS INTEGER), 19) AS k FROM v, p
),
k1 AS (
  SELECT x, lo, hi, width,
         CASE WHEN x < (CASE WHEN k >= 20 THEN hi ELSE lo + k * width END) THEN k - 1 ELSE k END AS k
  FROM k0
),
k2 AS (
  SELECT CASE WHEN x >= (CASE WHEN k + 1 >= 20 THEN hi ELSE lo + (k + 1) * width END) AND k <> 19
              THEN k + 1 ELSE k END AS bin
  FROM k1
),
counts AS (SELECT bin, count(*) AS c FROM k2 GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(20) t(i))
SELECT g.bin,
       lo + g.bin * width AS bin_start,
       CASE WHEN g.bin + 1 >= 20 THEN hi ELSE lo + (g.bin + 1) * width END AS bin_end,
       coalesce(c.c, 0) AS count
FROM grid g CROSS JOIN p LEFT JOIN counts c ON g.bin = c.bin
ORDER BY g.bin
