-- Defect rate and volume per assembly line over the stored facts.
SELECT m.assembly_line,
       100.0::DOUBLE * count(*) FILTER (WHERE f.defect_flag) / count(*) AS defect_rate_pct,
       count(*) AS count
FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
WHERE m.assembly_line IS NOT NULL
GROUP BY m.assembly_line
ORDER BY defect_rate_pct DESC, m.assembly_line
