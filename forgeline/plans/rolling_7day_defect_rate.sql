-- Trailing seven-day units, defects and defect rate per line and production day.
WITH daily AS (
  SELECT m.assembly_line, d.full_date, count(*) AS units, count(*) FILTER (WHERE f.defect_flag) AS defects
  FROM production_facts f
  JOIN machine_registry m ON f.machine_id = m.machine_id
  JOIN calendar_days d ON f.date_id = d.date_id
  WHERE m.assembly_line IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.assembly_line, a.full_date,
       CAST(sum(b.units) AS BIGINT) AS units_7d,
       CAST(sum(b.defects) AS BIGINT) AS defects_7d,
       100.0::DOUBLE * sum(b.defects) / sum(b.units) AS defect_rate_7d_pct
FROM daily a
JOIN daily b ON a.assembly_line = b.assembly_line
            AND b.full_date BETWEEN a.full_date - INTERVAL 6 DAY AND a.full_date
GROUP BY a.assembly_line, a.full_date
ORDER BY 1, 2
