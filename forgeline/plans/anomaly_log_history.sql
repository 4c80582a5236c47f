WITH logged AS (
    SELECT detected_at, production_id, count(*) AS anomalies
    FROM logged_anomalies
    GROUP BY ALL
)
SELECT
    now.detected_at,
    now.production_id,
    now.anomalies,
    count(other.detected_at) FILTER (WHERE other.detected_at < now.detected_at) AS earlier_runs,
    count(other.detected_at) AS total_runs
FROM logged AS now
JOIN logged AS other USING (production_id)
GROUP BY now.detected_at, now.production_id, now.anomalies
