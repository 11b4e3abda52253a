-- Cycle keys delivered with two or more distinct rows.
WITH d AS (SELECT fleet_code, unit_nr, time_cycles, setting_1, setting_2, setting_3, s_1, s_2, s_3, s_4, s_5, s_6, s_7, s_8, s_9, s_10, s_11, s_12, s_13, s_14, s_15, s_16, s_17, s_18, s_19, s_20, s_21, count(*) AS copies FROM cycle_readings GROUP BY ALL)
SELECT fleet_code, unit_nr, time_cycles, count(*) AS versions, sum(copies)::BIGINT AS copies
FROM d GROUP BY fleet_code, unit_nr, time_cycles HAVING count(*) >= 2
