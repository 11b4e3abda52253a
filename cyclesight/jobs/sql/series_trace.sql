-- First ten cycles of FLT149's smallest unit.
WITH u AS (SELECT min(unit_nr) AS unit_nr FROM cycle_readings WHERE fleet_code = 'FLT149'),
r AS (SELECT c.*, row_number() OVER (PARTITION BY fleet_code, unit_nr ORDER BY time_cycles ASC NULLS FIRST, setting_1 ASC NULLS FIRST, setting_2 ASC NULLS FIRST, setting_3 ASC NULLS FIRST, s_1 ASC NULLS FIRST, s_2 ASC NULLS FIRST, s_3 ASC NULLS FIRST, s_4 ASC NULLS FIRST, s_5 ASC NULLS FIRST, s_6 ASC NULLS FIRST, s_7 ASC NULLS FIRST, s_8 ASC NULLS FIRST, s_9 ASC NULLS FIRST, s_10 ASC NULLS FIRST, s_11 ASC NULLS FIRST, s_12 ASC NULLS FIRST, s_13 ASC NULLS FIRST, s_14 ASC NULLS FIRST, s_15 ASC NULLS FIRST, s_16 ASC NULLS FIRST, s_17 ASC NULLS FIRST, s_18 ASC NULLS FIRST, s_19 ASC NULLS FIRST, s_20 ASC NULLS FIRST, s_21 ASC NULLS FIRST) AS position FROM cycle_readings c JOIN u USING (unit_nr) WHERE c.fleet_code = 'FLT149')
SELECT CAST(position AS INTEGER) AS position, time_cycles, s_2, s_3, s_4 FROM r WHERE position <= 10
