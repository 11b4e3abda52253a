-- Readings per horizon label.
WITH l AS (SELECT CAST(max(time_cycles) OVER (PARTITION BY fleet_code, unit_nr) - time_cycles <= 30 AS INTEGER) AS label FROM cycle_readings)
SELECT label, count(*) AS count FROM l GROUP BY label
