-- Per operator volume, defects, means and downtime with stored roster attributes.
WITH p AS (
  SELECT f.operator_id, count(*) AS units, count(*) FILTER (WHERE f.defect_flag) AS defects,
         avg(f.cycle_time_seconds::DOUBLE) AS avg_cycle_time, avg(f.torque_value::DOUBLE) AS avg_torque,
         CAST(sum(f.downtime_minutes) AS DECIMAL(20,2)) AS total_downtime
  FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
  GROUP BY f.operator_id
)
SELECT p.operator_id, r.shift, r.experience_level, p.units, p.defects,
       100.0::DOUBLE * p.defects / p.units AS defect_rate_pct, p.avg_cycle_time, p.avg_torque, p.total_downtime
FROM p LEFT JOIN operator_roster r ON p.operator_id = r.operator_id
ORDER BY p.operator_id
