-- Stored facts whose machine, operator or day has no dimension row, per missing value.
SELECT 'machine_id' AS reference, machine_id AS missing_value, count(*) AS fact_rows
FROM production_facts WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machine_registry WHERE machine_id IS NOT NULL)
GROUP BY machine_id
UNION ALL
SELECT 'operator_id', operator_id, count(*)
FROM production_facts WHERE operator_id IS NOT NULL AND operator_id NOT IN (SELECT operator_id FROM operator_roster WHERE operator_id IS NOT NULL)
GROUP BY operator_id
UNION ALL
SELECT 'date_id', date_id, count(*)
FROM production_facts WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM calendar_days WHERE date_id IS NOT NULL)
GROUP BY date_id
ORDER BY 1, 2
