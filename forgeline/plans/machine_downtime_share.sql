-- Each machine's total downtime, share of all downtime and rank.
WITH t AS (
  SELECT f.machine_id, m.machine_description, CAST(sum(f.downtime_minutes) AS DECIMAL(20,2)) AS total_downtime
  FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
  GROUP BY f.machine_id, m.machine_description
)
SELECT machine_id, machine_description, total_downtime,
       CASE WHEN sum(total_downtime) OVER () = 0 THEN NULL
            ELSE 100.0::DOUBLE * total_downtime::DOUBLE / (sum(total_downtime) OVER ())::DOUBLE END AS share_pct,
       CAST(row_number() OVER (ORDER BY total_downtime DESC, machine_id) AS INTEGER) AS downtime_rank
FROM t
ORDER BY downtime_rank
