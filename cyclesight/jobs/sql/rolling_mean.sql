-- Mean of each sensor over the row and 19 before it in the unit's history.
SELECT fleet_code, unit_nr, time_cycles, avg(s_1) OVER w AS s_1_rm, avg(s_2) OVER w AS s_2_rm, avg(s_3) OVER w AS s_3_rm, avg(s_4) OVER w AS s_4_rm, avg(s_5) OVER w AS s_5_rm, avg(s_6) OVER w AS s_6_rm, avg(s_7) OVER w AS s_7_rm, avg(s_8) OVER w AS s_8_rm, avg(s_9) OVER w AS s_9_rm, avg(s_10) OVER w AS s_10_rm, avg(s_11) OVER w AS s_11_rm, avg(s_12) OVER w AS s_12_rm, avg(s_13) OVER w AS s_13_rm, avg(s_14) OVER w AS s_14_rm, avg(s_15) OVER w AS s_15_rm, avg(s_16) OVER w AS s_16_rm, avg(s_17) OVER w AS s_17_rm, avg(s_18) OVER w AS s_18_rm, avg(s_19) OVER w AS s_19_rm, avg(s_20) OVER w AS s_20_rm, avg(s_21) OVER w AS s_21_rm
FROM cycle_readings
WINDOW w AS (PARTITION BY fleet_code, unit_nr ORDER BY time_cycles ASC NULLS FIRST, setting_1 ASC NULLS FIRST, setting_2 ASC NULLS FIRST, setting_3 ASC NULLS FIRST, s_1 ASC NULLS FIRST, s_2 ASC NULLS FIRST, s_3 ASC NULLS FIRST, s_4 ASC NULLS FIRST, s_5 ASC NULLS FIRST, s_6 ASC NULLS FIRST, s_7 ASC NULLS FIRST, s_8 ASC NULLS FIRST, s_9 ASC NULLS FIRST, s_10 ASC NULLS FIRST, s_11 ASC NULLS FIRST, s_12 ASC NULLS FIRST, s_13 ASC NULLS FIRST, s_14 ASC NULLS FIRST, s_15 ASC NULLS FIRST, s_16 ASC NULLS FIRST, s_17 ASC NULLS FIRST, s_18 ASC NULLS FIRST, s_19 ASC NULLS FIRST, s_20 ASC NULLS FIRST, s_21 ASC NULLS FIRST ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
