-- Landing files whose cleaned rows break a warehouse constraint, per rule.
WITH texts AS (
  SELECT batch_file, received_at,
         "engine_id" AS raw_engine_id, CASE WHEN "engine_id" IS NULL OR trim("engine_id", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("engine_id", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_engine_id,
         "assembly_line" AS raw_assembly_line, CASE WHEN "assembly_line" IS NULL OR trim("assembly_line", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("assembly_line", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_assembly_line,
         "operator_id" AS raw_operator_id, CASE WHEN "operator_id" IS NULL OR trim("operator_id", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("operator_id", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_operator_id,
         "torque_value" AS raw_torque_value, CASE WHEN "torque_value" IS NULL OR trim("torque_value", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("torque_value", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_torque_value,
         "temperature_celsius" AS raw_temperature_celsius, CASE WHEN "temperature_celsius" IS NULL OR trim("temperature_celsius", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("temperature_celsius", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_temperature_celsius,
         "cycle_time_seconds" AS raw_cycle_time_seconds, CASE WHEN "cycle_time_seconds" IS NULL OR trim("cycle_time_seconds", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("cycle_time_seconds", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_cycle_time_seconds,
         "defect_flag" AS raw_defect_flag, CASE WHEN "defect_flag" IS NULL OR trim("defect_flag", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("defect_flag", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_defect_flag,
         "downtime_minutes" AS raw_downtime_minutes, CASE WHEN "downtime_minutes" IS NULL OR trim("downtime_minutes", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("downtime_minutes", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_downtime_minutes,
         "timestamp" AS raw_timestamp, CASE WHEN "timestamp" IS NULL OR trim("timestamp", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim("timestamp", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS t_timestamp
  FROM build_records
),
parsed AS (
  SELECT batch_file, received_at,
         t_engine_id AS engine_id,
         TRY_CAST(trunc((CASE WHEN regexp_full_match(t_assembly_line, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_assembly_line AS DOUBLE)) THEN TRY_CAST(t_assembly_line AS DOUBLE) END)) AS INTEGER) AS assembly_line,
         TRY_CAST(trunc((CASE WHEN regexp_full_match(t_operator_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_operator_id AS DOUBLE)) THEN TRY_CAST(t_operator_id AS DOUBLE) END)) AS INTEGER) AS operator_id,
         (CASE WHEN regexp_full_match(t_torque_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_torque_value AS DOUBLE)) THEN TRY_CAST(t_torque_value AS DOUBLE) END) AS torque_value,
         (CASE WHEN regexp_full_match(t_temperature_celsius, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_temperature_celsius AS DOUBLE)) THEN TRY_CAST(t_temperature_celsius AS DOUBLE) END) AS temperature_celsius,
         (CASE WHEN regexp_full_match(t_cycle_time_seconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_cycle_time_seconds AS DOUBLE)) THEN TRY_CAST(t_cycle_time_seconds AS DOUBLE) END) AS cycle_time_seconds,
         CASE WHEN lower(t_defect_flag) IN ('true','t','yes','y') THEN TRUE
              WHEN lower(t_defect_flag) IN ('false','f','no','n') THEN FALSE
              WHEN (CASE WHEN regexp_full_match(t_defect_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_defect_flag AS DOUBLE)) THEN TRY_CAST(t_defect_flag AS DOUBLE) END) IS NOT NULL THEN (CASE WHEN regexp_full_match(t_defect_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_defect_flag AS DOUBLE)) THEN TRY_CAST(t_defect_flag AS DOUBLE) END) <> 0 END AS defect_flag,
         (CASE WHEN regexp_full_match(t_downtime_minutes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_downtime_minutes AS DOUBLE)) THEN TRY_CAST(t_downtime_minutes AS DOUBLE) END) AS downtime_minutes,
         CASE WHEN regexp_full_match(t_timestamp, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(regexp_extract(t_timestamp, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['d','c','f','o']).d || ' ' || coalesce(nullif(regexp_extract(t_timestamp, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['d','c','f','o']).c, ''), '00:00:00') || '.' || rpad(substr(regexp_extract(t_timestamp, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['d','c','f','o']).f, 1, 6), 6, '0') || CASE WHEN regexp_extract(t_timestamp, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['d','c','f','o']).o IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(t_timestamp, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', ['d','c','f','o']).o END, '%Y-%m-%d %H:%M:%S.%f%z') AS TIMESTAMP) END AS "timestamp",
         raw_engine_id, t_engine_id,
         raw_assembly_line, t_assembly_line,
         raw_operator_id, t_operator_id,
         raw_torque_value, t_torque_value,
         raw_temperature_celsius, t_temperature_celsius,
         raw_cycle_time_seconds, t_cycle_time_seconds,
         raw_defect_flag, t_defect_flag,
         raw_downtime_minutes, t_downtime_minutes,
         raw_timestamp, t_timestamp
  FROM texts
),
staged AS (
  SELECT *,
    CASE WHEN torque_value IS NULL OR torque_value < 0 OR torque_value > 1000 THEN 'torque_out_of_range'
         WHEN engine_id IS NULL THEN 'missing_engine_id'
         WHEN assembly_line IS NULL THEN 'missing_assembly_line'
         WHEN operator_id IS NULL THEN 'missing_operator_id'
         WHEN temperature_celsius IS NULL THEN 'missing_temperature_celsius'
         WHEN cycle_time_seconds IS NULL THEN 'missing_cycle_time_seconds'
         WHEN defect_flag IS NULL THEN 'missing_defect_flag'
         WHEN "timestamp" IS NULL THEN 'missing_timestamp'
    END AS reason
  FROM parsed
),
cleaned AS (
  SELECT batch_file, received_at, engine_id, assembly_line, operator_id, torque_value, temperature_celsius,
         cycle_time_seconds, defect_flag, coalesce(downtime_minutes, 0.0) AS downtime_minutes, "timestamp",
         CAST(strftime("timestamp", '%Y%m%d') AS INTEGER) AS date_id,
         raw_engine_id,
         raw_assembly_line,
         raw_operator_id,
         raw_torque_value,
         raw_temperature_celsius,
         raw_cycle_time_seconds,
         raw_defect_flag,
         raw_downtime_minutes,
         raw_timestamp
  FROM staged WHERE reason IS NULL
),
violations AS (
  SELECT batch_file,
         count(*) FILTER (WHERE assembly_line IS NULL OR assembly_line NOT BETWEEN 1 AND 5) AS line_range,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(engine_id, '\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), FALSE)) AS engine_id_format,
         count(*) FILTER (WHERE (abs(torque_value) >= 1e9 OR abs(round(CAST(CAST(torque_value AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000) OR (abs(temperature_celsius) >= 1e9 OR abs(round(CAST(CAST(temperature_celsius AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000) OR (abs(cycle_time_seconds) >= 1e9 OR abs(round(CAST(CAST(cycle_time_seconds AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000) OR (abs(downtime_minutes) >= 1e9 OR abs(round(CAST(CAST(downtime_minutes AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000)) AS decimal_range
  FROM cleaned GROUP BY batch_file
),
rejections AS (
  SELECT batch_file, rule, violations FROM (
    SELECT batch_file, 'line_range' AS rule, line_range AS violations FROM violations
    UNION ALL SELECT batch_file, 'engine_id_format', engine_id_format FROM violations
    UNION ALL SELECT batch_file, 'decimal_range', decimal_range FROM violations
  ) WHERE violations > 0
)
SELECT batch_file, rule, violations FROM rejections ORDER BY batch_file, rule
