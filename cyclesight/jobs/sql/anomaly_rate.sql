-- Share of degraded readings and row count per fleet.
WITH l AS (SELECT fleet_code, CAST(max(time_cycles) OVER (PARTITION BY fleet_code, unit_nr) - time_cycles <= 30 AS INTEGER) AS label FROM cycle_readings)
SELECT fleet_code, avg(label) AS anomaly_rate, count(*) AS n FROM l GROUP BY fleet_code
