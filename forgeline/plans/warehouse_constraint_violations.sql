-- Breaches of each declared constraint of the stored tables, one row per table and rule.
WITH keys AS (
  SELECT 'production_facts' AS table_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS v
  FROM (SELECT production_id AS k, count(*) AS n FROM production_facts GROUP BY 1)
  UNION ALL SELECT 'calendar_days', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)
  FROM (SELECT date_id AS k, count(*) AS n FROM calendar_days GROUP BY 1)
  UNION ALL SELECT 'machine_registry', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)
  FROM (SELECT machine_id AS k, count(*) AS n FROM machine_registry GROUP BY 1)
  UNION ALL SELECT 'operator_roster', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)
  FROM (SELECT operator_id AS k, count(*) AS n FROM operator_roster GROUP BY 1)
)
SELECT table_name, 'primary_key' AS rule, CAST(v AS BIGINT) AS violations FROM keys
UNION ALL
SELECT 'production_facts', 'not_null', count(*) FILTER (WHERE production_id IS NULL OR engine_id IS NULL OR machine_id IS NULL
  OR operator_id IS NULL OR date_id IS NULL OR torque_value IS NULL OR temperature_celsius IS NULL
  OR cycle_time_seconds IS NULL OR defect_flag IS NULL OR downtime_minutes IS NULL) FROM production_facts
UNION ALL
SELECT 'production_facts', 'uuid_format', count(*) FILTER (WHERE engine_id IS NOT NULL AND NOT regexp_full_match(engine_id,
  '\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
  FROM production_facts
UNION ALL
SELECT 'production_facts', 'decimal_range', count(*) FILTER (WHERE abs(torque_value) >= 100000000 OR abs(temperature_celsius) >= 100000000
  OR abs(cycle_time_seconds) >= 100000000 OR abs(downtime_minutes) >= 100000000) FROM production_facts
UNION ALL
SELECT 'calendar_days', 'not_null', count(*) FILTER (WHERE date_id IS NULL OR full_date IS NULL OR day IS NULL OR month IS NULL
  OR year IS NULL OR week_number IS NULL) FROM calendar_days
UNION ALL SELECT 'calendar_days', 'day_range', count(*) FILTER (WHERE day NOT BETWEEN 1 AND 31) FROM calendar_days
UNION ALL SELECT 'calendar_days', 'month_range', count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) FROM calendar_days
UNION ALL SELECT 'calendar_days', 'week_range', count(*) FILTER (WHERE week_number NOT BETWEEN 1 AND 53) FROM calendar_days
UNION ALL
SELECT 'machine_registry', 'not_null', count(*) FILTER (WHERE machine_id IS NULL OR assembly_line IS NULL) FROM machine_registry
UNION ALL SELECT 'machine_registry', 'line_range', count(*) FILTER (WHERE assembly_line NOT BETWEEN 1 AND 5) FROM machine_registry
UNION ALL
SELECT 'operator_roster', 'not_null', count(*) FILTER (WHERE operator_id IS NULL OR shift IS NULL OR experience_level IS NULL) FROM operator_roster
UNION ALL SELECT 'operator_roster', 'text_length', count(*) FILTER (WHERE length(shift) > 20 OR length(experience_level) > 20) FROM operator_roster
ORDER BY 1, 2
