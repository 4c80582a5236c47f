-- Exact interpolated cycle-time percentiles per assembly line.
SELECT m.assembly_line, count(*) AS n,
       quantile_cont(f.cycle_time_seconds::DOUBLE, 0.5) AS p50,
       quantile_cont(f.cycle_time_seconds::DOUBLE, 0.9) AS p90,
       quantile_cont(f.cycle_time_seconds::DOUBLE, 0.99) AS p99
FROM production_facts f JOIN machine_registry m ON f.machine_id = m.machine_id
WHERE m.assembly_line IS NOT NULL
GROUP BY m.assembly_line
ORDER BY m.assembly_line
