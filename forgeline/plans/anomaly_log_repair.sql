WITH log AS (
    SELECT a.*, f.production_id IS NULL AS no_fact
    FROM logged_anomalies a LEFT JOIN (SELECT DISTINCT production_id FROM production_facts) f USING (production_id)
),
ranked AS (
    SELECT anomaly_id, production_id, detected_at, no_fact,
           min(anomaly_id) OVER (
               PARTITION BY no_fact, production_id, lower(engine_id), machine_id, assembly_line, operator_id, date_id, full_date,
                            torque_value, temperature_celsius, cycle_time_seconds, defect_flag, downtime_minutes,
                            torque_zscore, iforest_score, zscore_anomaly, iforest_anomaly, anomaly_type, detected_at
           ) AS kept
    FROM log
)
SELECT anomaly_id, production_id, detected_at,
       CASE WHEN no_fact THEN 'no_fact' ELSE 'repeated' END AS reason,
       CASE WHEN no_fact THEN NULL ELSE kept END AS kept_anomaly_id
FROM ranked
WHERE no_fact OR anomaly_id <> kept
