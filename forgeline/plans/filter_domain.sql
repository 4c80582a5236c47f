-- Earliest and latest day and the sorted distinct lines of the dashboard view.
SELECT min(d.full_date) AS min_date, max(d.full_date) AS max_date,
       list_sort(list_distinct(list(m.assembly_line))) AS lines
FROM production_facts f
JOIN machine_registry m ON f.machine_id = m.machine_id
JOIN calendar_days d ON f.date_id = d.date_id
HAVING count(*) > 0
