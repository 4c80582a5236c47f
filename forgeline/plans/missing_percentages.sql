-- Share of missing values (null, blank or a missing token) per raw column.
SELECT * FROM (
  SELECT 'engine_id' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "engine_id" IS NULL OR regexp_replace("engine_id", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'assembly_line' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "assembly_line" IS NULL OR regexp_replace("assembly_line", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'operator_id' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "operator_id" IS NULL OR regexp_replace("operator_id", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'torque_value' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "torque_value" IS NULL OR regexp_replace("torque_value", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'temperature_celsius' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "temperature_celsius" IS NULL OR regexp_replace("temperature_celsius", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'cycle_time_seconds' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "cycle_time_seconds" IS NULL OR regexp_replace("cycle_time_seconds", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'defect_flag' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "defect_flag" IS NULL OR regexp_replace("defect_flag", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'downtime_minutes' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "downtime_minutes" IS NULL OR regexp_replace("downtime_minutes", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'timestamp' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "timestamp" IS NULL OR regexp_replace("timestamp", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'batch_file' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE "batch_file" IS NULL OR regexp_replace("batch_file", '^\s+|\s+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
  UNION ALL
  SELECT 'received_at' AS "column", 100.0::DOUBLE * count(*) FILTER (WHERE received_at IS NULL) / count(*) AS missing_pct FROM build_records HAVING count(*) > 0
) ORDER BY missing_pct DESC, "column"
