-- Per machine the day that splits its torques best: least squared differences from the means before it and from it on.
WITH units AS (
  SELECT f.machine_id, f.date_id, f.torque_value::DOUBLE - 500 AS torque
  FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
),
days AS (
  SELECT machine_id, date_id, count(*) AS n, sum(torque) AS s, sum(torque * torque) AS q FROM units GROUP BY ALL
),
splits AS (
  SELECT d.machine_id, d.date_id,
         sum(o.n) FILTER (o.date_id < d.date_id) AS n1, sum(o.n) FILTER (o.date_id >= d.date_id) AS n2,
         sum(o.s) FILTER (o.date_id < d.date_id) AS s1, sum(o.s) FILTER (o.date_id >= d.date_id) AS s2, sum(o.q) AS q
  FROM days d JOIN days o ON d.machine_id = o.machine_id
  GROUP BY ALL
),
judged AS (
  SELECT *, q - s1 * s1 / n1 - s2 * s2 / n2 AS inside, q - (s1 + s2) * (s1 + s2) / (n1 + n2) AS overall
  FROM splits WHERE n1 > 0
)
SELECT machine_id, date_id AS change_date_id, n1::BIGINT AS units_before, n2::BIGINT AS units_after,
       500 + s1 / n1 AS avg_torque_before, 500 + s2 / n2 AS avg_torque_after,
       CASE WHEN overall > 0 THEN 100 * (1 - inside / overall) ELSE 0 END AS explained_pct
FROM judged
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY inside, date_id) = 1
ORDER BY machine_id
