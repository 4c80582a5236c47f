-- Facts joined to their machine and stored day.
SELECT f.production_id, f.engine_id, f.machine_id, m.assembly_line, m.machine_description,
       f.operator_id, f.date_id, d.full_date, f.torque_value, f.temperature_celsius,
       f.cycle_time_seconds, f.defect_flag, f.downtime_minutes
FROM production_facts f
JOIN machine_registry m ON f.machine_id = m.machine_id
JOIN calendar_days d ON f.date_id = d.date_id
