-- Torque z-score of every unit in the anomaly view against all units.
WITH v AS (
  SELECT f.production_id, f.torque_value::DOUBLE AS x
  FROM production_facts f
  JOIN machine_registry m ON f.machine_id = m.machine_id
  JOIN calendar_days d ON f.date_id = d.date_id
),
s AS (SELECT avg(x) AS mu, stddev_pop(x) AS sd, min(x) = max(x) AS flat FROM v)
SELECT production_id,
       CASE WHEN flat THEN NULL ELSE (x - mu) / sd END AS torque_zscore,
       coalesce(CASE WHEN flat THEN NULL ELSE abs((x - mu) / sd) > 3.0 END, FALSE) AS zscore_anomaly
FROM v CROSS JOIN s
