-- Top five machines by total downtime, null descriptions left out.
WITH t AS (
  SELECT f.machine_id, m.machine_description, CAST(sum(f.downtime_minutes) AS DECIMAL(20,2)) AS downtime_minutes
  FROM production_facts f
  JOIN machine_registry m ON f.machine_id = m.machine_id
  JOIN calendar_days d ON f.date_id = d.date_id
  WHERE m.machine_description IS NOT NULL
  GROUP BY f.machine_id, m.machine_description
)
SELECT CAST(row_number() OVER (ORDER BY downtime_minutes DESC, machine_id) AS INTEGER) AS rank,
       machine_id, machine_description, downtime_minutes
FROM t
ORDER BY rank
LIMIT 5
