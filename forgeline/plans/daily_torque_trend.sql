-- Mean stored torque per production day.
SELECT d.full_date, avg(f.torque_value::DOUBLE) AS avg_torque
FROM production_facts f
JOIN machine_registry m ON f.machine_id = m.machine_id
JOIN calendar_days d ON f.date_id = d.date_id
GROUP BY d.full_date
ORDER BY d.full_date
