-- z-score of each group's mean torque among the unweighted group means (days).
WITH g AS (
  SELECT f.date_id, avg(f.torque_value::DOUBLE) AS avg_torque
  FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
  GROUP BY f.date_id
),
s AS (SELECT avg(avg_torque) AS mu, stddev_pop(avg_torque) AS sigma, min(avg_torque) = max(avg_torque) AS flat FROM g),
z AS (
  SELECT g.date_id, g.avg_torque,
         CASE WHEN s.flat THEN 0.0::DOUBLE ELSE (g.avg_torque - s.mu) / s.sigma END AS zscore
  FROM g CROSS JOIN s
)
SELECT date_id, avg_torque, zscore, abs(zscore) > 3.0 AS is_drift
FROM z
ORDER BY abs(zscore) DESC, date_id
