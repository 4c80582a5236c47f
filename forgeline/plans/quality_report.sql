-- Long-form quality report over facts joined to machines.
WITH v AS (
  SELECT f.production_id, f.engine_id, f.machine_id, m.assembly_line, m.machine_description,
         f.operator_id, f.date_id, f.torque_value, f.temperature_celsius,
         f.cycle_time_seconds, f.defect_flag, f.downtime_minutes
  FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
),
miss AS (
  SELECT 'column_missingness' AS scope, col AS entity, 'missing_pct' AS metric, pct AS value
  FROM (
    SELECT unnest(['production_id','engine_id','machine_id','assembly_line','machine_description','operator_id',
                   'date_id','torque_value','temperature_celsius','cycle_time_seconds','defect_flag','downtime_minutes']) AS col,
           unnest([
             100.0::DOUBLE * count(*) FILTER (WHERE production_id IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE engine_id IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE machine_id IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE assembly_line IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE machine_description IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE operator_id IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE date_id IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE torque_value IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE temperature_celsius IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE cycle_time_seconds IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE defect_flag IS NULL) / count(*),
             100.0::DOUBLE * count(*) FILTER (WHERE downtime_minutes IS NULL) / count(*)]) AS pct
    FROM v HAVING count(*) > 0
  )
),
line AS (
  SELECT assembly_line, 100.0::DOUBLE * count(*) FILTER (WHERE defect_flag) / count(*) AS rate, count(*) AS n
  FROM v WHERE assembly_line IS NOT NULL GROUP BY assembly_line
),
mach AS (
  SELECT machine_id, avg(torque_value::DOUBLE) AS avg_torque, count(*) AS n FROM v GROUP BY machine_id
),
s AS (SELECT avg(avg_torque) AS mu, stddev_pop(avg_torque) AS sigma, min(avg_torque) = max(avg_torque) AS flat FROM mach),
drift AS (
  SELECT machine_id, CASE WHEN flat THEN 0.0::DOUBLE ELSE (avg_torque - mu) / sigma END AS z FROM mach CROSS JOIN s
)
SELECT * FROM miss
UNION ALL SELECT 'assembly_line_defect_rate', 'line_' || assembly_line, 'defect_rate_pct', rate FROM line
UNION ALL SELECT 'assembly_line_volume', 'line_' || assembly_line, 'record_count', n::DOUBLE FROM line
UNION ALL SELECT 'machine_avg_torque', 'machine_' || machine_id, 'avg_torque', avg_torque FROM mach
UNION ALL SELECT 'machine_volume', 'machine_' || machine_id, 'record_count', n::DOUBLE FROM mach
UNION ALL SELECT 'machine_torque_drift', 'machine_' || machine_id, 'zscore', z FROM drift
UNION ALL SELECT 'machine_torque_drift', 'machine_' || machine_id, 'is_drift', CASE WHEN abs(z) > 3.0 THEN 1.0 ELSE 0.0 END::DOUBLE FROM drift
