-- Units, defects, defect rate and downtime per stored year, ISO week and line.
SELECT d.year, d.week_number, m.assembly_line, count(*) AS units,
       count(*) FILTER (WHERE f.defect_flag) AS defects,
       100.0::DOUBLE * count(*) FILTER (WHERE f.defect_flag) / count(*) AS defect_rate_pct,
       CAST(sum(f.downtime_minutes) AS DECIMAL(20,2)) AS total_downtime
FROM production_facts f
JOIN machine_registry m ON f.machine_id = m.machine_id
JOIN calendar_days d ON f.date_id = d.date_id
GROUP BY d.year, d.week_number, m.assembly_line
ORDER BY 1, 2, 3
