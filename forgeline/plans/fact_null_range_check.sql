-- Null count per fact column and torque values outside 0 to 1000.
SELECT * FROM (
  SELECT 'null_production_id' AS check_name, count(*) FILTER (WHERE production_id IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_engine_id' AS check_name, count(*) FILTER (WHERE engine_id IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_machine_id' AS check_name, count(*) FILTER (WHERE machine_id IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_operator_id' AS check_name, count(*) FILTER (WHERE operator_id IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_date_id' AS check_name, count(*) FILTER (WHERE date_id IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_torque_value' AS check_name, count(*) FILTER (WHERE torque_value IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_temperature_celsius' AS check_name, count(*) FILTER (WHERE temperature_celsius IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_cycle_time_seconds' AS check_name, count(*) FILTER (WHERE cycle_time_seconds IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_defect_flag' AS check_name, count(*) FILTER (WHERE defect_flag IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'null_downtime_minutes' AS check_name, count(*) FILTER (WHERE downtime_minutes IS NULL) AS violations FROM production_facts
  UNION ALL
  SELECT 'torque_range', count(*) FILTER (WHERE torque_value < 0 OR torque_value > 1000) FROM production_facts
)
