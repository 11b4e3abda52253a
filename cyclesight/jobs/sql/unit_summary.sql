-- First and last cycle, readings and degraded readings per unit.
WITH l AS (SELECT *, max(time_cycles) OVER (PARTITION BY fleet_code, unit_nr) AS last FROM cycle_readings)
SELECT fleet_code, unit_nr, min(time_cycles) AS first_cycle, max(time_cycles) AS last_cycle, count(*) AS rows,
       sum(CAST(last - time_cycles <= 30 AS BIGINT))::BIGINT AS positives
FROM l GROUP BY fleet_code, unit_nr
