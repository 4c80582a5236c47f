SELECT production_id, count(*) AS anomalies
FROM logged_anomalies
WHERE production_id NOT IN (SELECT production_id FROM production_facts)
GROUP BY production_id
