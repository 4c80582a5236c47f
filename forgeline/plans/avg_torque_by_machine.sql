-- Mean stored torque and volume per machine.
SELECT f.machine_id, avg(f.torque_value::DOUBLE) AS avg_torque, count(*) AS count
FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
GROUP BY f.machine_id
ORDER BY avg_torque DESC, f.machine_id
