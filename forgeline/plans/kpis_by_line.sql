-- The headline figures per assembly line.
WITH v AS (
  SELECT f.* , m.assembly_line, d.full_date
  FROM production_facts f
  JOIN machine_registry m ON f.machine_id = m.machine_id
  JOIN calendar_days d ON f.date_id = d.date_id
)
SELECT assembly_line,
       count(*) AS total_units,
       100.0::DOUBLE * count(*) FILTER (WHERE defect_flag) / count(*) AS defect_rate_pct,
       avg(cycle_time_seconds::DOUBLE) AS avg_cycle_time,
       CAST(sum(downtime_minutes) AS DECIMAL(20,2)) AS total_downtime
FROM v
WHERE assembly_line IS NOT NULL
GROUP BY assembly_line
ORDER BY assembly_line
