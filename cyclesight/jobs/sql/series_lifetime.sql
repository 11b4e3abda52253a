-- Each series' largest cycle on every reading.
SELECT fleet_code, unit_nr, time_cycles, max(time_cycles) OVER (PARTITION BY fleet_code, unit_nr) AS max_cycle
FROM cycle_readings
