-- Units, defects, defect rate, mean cycle time and downtime per day and line.
SELECT d.full_date, m.assembly_line, count(*) AS units,
       count(*) FILTER (WHERE f.defect_flag) AS defects,
       100.0::DOUBLE * count(*) FILTER (WHERE f.defect_flag) / count(*) AS defect_rate_pct,
       avg(f.cycle_time_seconds::DOUBLE) AS avg_cycle_time,
       CAST(sum(f.downtime_minutes) AS DECIMAL(20,2)) AS total_downtime
FROM production_facts f
JOIN machine_registry m ON f.machine_id = m.machine_id
JOIN calendar_days d ON f.date_id = d.date_id
GROUP BY d.full_date, m.assembly_line
ORDER BY d.full_date, m.assembly_line
