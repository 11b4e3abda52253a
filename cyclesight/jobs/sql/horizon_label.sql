-- Degradation label: 1 when the remaining life is at most 30 cycles.
SELECT fleet_code, unit_nr, time_cycles, RUL, CAST(RUL <= 30 AS INTEGER) AS label
FROM (SELECT *, max(time_cycles) OVER (PARTITION BY fleet_code, unit_nr) - time_cycles AS RUL FROM cycle_readings)
