-- Units whose cycle counter has holes.
WITH u AS (SELECT fleet_code, unit_nr, min(time_cycles) AS first_cycle, max(time_cycles) AS last_cycle,
                  count(DISTINCT time_cycles) AS distinct_cycles FROM cycle_readings GROUP BY ALL)
SELECT *, last_cycle - first_cycle + 1 - distinct_cycles AS missing_cycles FROM u WHERE last_cycle - first_cycle + 1 - distinct_cycles > 0
