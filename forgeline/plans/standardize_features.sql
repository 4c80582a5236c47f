-- The four detection features centred and scaled by population deviation.
WITH v AS (
  SELECT f.production_id, f.torque_value::DOUBLE AS a, f.temperature_celsius::DOUBLE AS b,
         f.cycle_time_seconds::DOUBLE AS c, f.downtime_minutes::DOUBLE AS d
  FROM production_facts f
  JOIN machine_registry m ON f.machine_id = m.machine_id
  JOIN calendar_days dd ON f.date_id = dd.date_id
),
s AS (
  SELECT avg(a) AS ma, stddev_pop(a) AS sa, min(a) = max(a) AS fa,
         avg(b) AS mb, stddev_pop(b) AS sb, min(b) = max(b) AS fb,
         avg(c) AS mc, stddev_pop(c) AS sc, min(c) = max(c) AS fc,
         avg(d) AS md, stddev_pop(d) AS sd, min(d) = max(d) AS fd
  FROM v
)
SELECT production_id,
       CASE WHEN fa THEN 0.0 ELSE (a - ma) / sa END AS torque_scaled,
       CASE WHEN fb THEN 0.0 ELSE (b - mb) / sb END AS temperature_scaled,
       CASE WHEN fc THEN 0.0 ELSE (c - mc) / sc END AS cycle_time_scaled,
       CASE WHEN fd THEN 0.0 ELSE (d - md) / sd END AS downtime_scaled
FROM v CROSS JOIN s
