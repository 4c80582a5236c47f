-- Required raw columns missing from the landing rows.
SELECT c AS column_name FROM (SELECT unnest(['engine_id','assembly_line','operator_id','torque_value','temperature_celsius','cycle_time_seconds','defect_flag','downtime_minutes','timestamp']) AS c)
WHERE c NOT IN (SELECT column_name FROM (DESCRIBE build_records))
ORDER BY 1
