-- After a reset every warehouse table exists and is empty.
SELECT table_name, CAST(0 AS BIGINT) AS row_count
FROM (SELECT unnest(['dim_date', 'dim_machine', 'dim_operator', 'fact_production', 'production_anomalies']) AS table_name)
