-- Torque z-score of every unit against the units of its own machine.
WITH v AS (
  SELECT f.production_id, f.machine_id, f.torque_value::DOUBLE AS x
  FROM production_facts f
  JOIN machine_registry m ON f.machine_id = m.machine_id
  JOIN calendar_days d ON f.date_id = d.date_id
),
s AS (SELECT machine_id, avg(x) AS mu, stddev_pop(x) AS sd, min(x) = max(x) AS flat FROM v GROUP BY machine_id)
SELECT v.production_id, v.machine_id,
       CASE WHEN flat THEN NULL ELSE (x - mu) / sd END AS torque_zscore,
       coalesce(CASE WHEN flat THEN NULL ELSE abs((x - mu) / sd) > 3.0 END, FALSE) AS zscore_anomaly
FROM v JOIN s ON v.machine_id = s.machine_id
