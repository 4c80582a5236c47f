-- Stored operators whose shift or experience departs from the standard derivation.
WITH d AS (
  SELECT operator_id, shift AS stored_shift,
         CASE WHEN operator_id % 3 = 0 THEN 'Night' WHEN operator_id % 2 = 0 THEN 'Evening' ELSE 'Day' END AS derived_shift,
         experience_level AS stored_experience,
         CASE WHEN operator_id >= 140 THEN 'Senior' WHEN operator_id >= 120 THEN 'Mid' ELSE 'Junior' END AS derived_experience
  FROM operator_roster
)
SELECT operator_id, stored_shift, derived_shift, stored_experience, derived_experience,
       CASE WHEN lower(regexp_replace(stored_shift, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(derived_shift)
              OR lower(regexp_replace(stored_experience, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(derived_experience)
            THEN 'value' ELSE 'format' END AS kind
FROM d
WHERE stored_shift IS DISTINCT FROM derived_shift OR stored_experience IS DISTINCT FROM derived_experience
ORDER BY operator_id
