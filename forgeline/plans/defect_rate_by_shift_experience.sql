-- Defect rate per normalised shift and experience level.
WITH r AS (
  SELECT operator_id,
         upper(substr(regexp_replace(shift, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(shift, '^\s+|\s+$', '', 'g'), 2)) AS shift,
         upper(substr(regexp_replace(experience_level, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(experience_level, '^\s+|\s+$', '', 'g'), 2)) AS experience_level
  FROM operator_roster
)
SELECT r.shift, r.experience_level, count(DISTINCT f.operator_id) AS operators, count(*) AS units,
       count(*) FILTER (WHERE f.defect_flag) AS defects,
       100.0::DOUBLE * count(*) FILTER (WHERE f.defect_flag) / count(*) AS defect_rate_pct
FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
LEFT JOIN r ON f.operator_id = r.operator_id
GROUP BY r.shift, r.experience_level
ORDER BY 1 NULLS LAST, 2 NULLS LAST
