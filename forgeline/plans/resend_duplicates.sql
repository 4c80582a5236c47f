-- Raw rows equal in all nine texts delivered more than once.
SELECT "engine_id", "assembly_line", "operator_id", "torque_value", "temperature_celsius", "cycle_time_seconds", "defect_flag", "downtime_minutes", "timestamp",
       count(*) AS copies, count(DISTINCT batch_file) AS files,
       CAST(min(received_at) AS TIMESTAMP) AS first_received_at, CAST(max(received_at) AS TIMESTAMP) AS last_received_at
FROM build_records GROUP BY ALL HAVING count(*) > 1
