WITH facts AS (
    SELECT production_id,
           min(production_id) OVER (
               PARTITION BY lower(engine_id), machine_id, operator_id, date_id, torque_value, temperature_celsius,
                            cycle_time_seconds, defect_flag, downtime_minutes
           ) AS kept_production_id
    FROM production_facts
),
named AS (SELECT production_id, count(*) AS n FROM logged_anomalies GROUP BY production_id)
SELECT f.production_id, f.kept_production_id, coalesce(n.n, 0) AS relinked_anomalies
FROM facts f LEFT JOIN named n USING (production_id)
WHERE f.production_id <> f.kept_production_id
