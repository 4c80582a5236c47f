-- 100 x mean defect flag per line, null flags excluded.
SELECT m.assembly_line, 100.0::DOUBLE * avg(CASE WHEN f.defect_flag THEN 1.0 WHEN NOT f.defect_flag THEN 0.0 END) AS defect_rate_pct
FROM production_facts f
JOIN machine_registry m ON f.machine_id = m.machine_id
JOIN calendar_days d ON f.date_id = d.date_id
WHERE m.assembly_line IS NOT NULL
GROUP BY m.assembly_line
ORDER BY m.assembly_line
