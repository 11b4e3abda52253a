-- Each sensor minus its value 20 rows earlier in the unit's history (itself when missing).
SELECT fleet_code, unit_nr, time_cycles, s_1 - coalesce(lag(s_1, 20) OVER (w), s_1) AS s_1_dl, s_2 - coalesce(lag(s_2, 20) OVER (w), s_2) AS s_2_dl, s_3 - coalesce(lag(s_3, 20) OVER (w), s_3) AS s_3_dl, s_4 - coalesce(lag(s_4, 20) OVER (w), s_4) AS s_4_dl, s_5 - coalesce(lag(s_5, 20) OVER (w), s_5) AS s_5_dl, s_6 - coalesce(lag(s_6, 20) OVER (w), s_6) AS s_6_dl, s_7 - coalesce(lag(s_7, 20) OVER (w), s_7) AS s_7_dl, s_8 - coalesce(lag(s_8, 20) OVER (w), s_8) AS s_8_dl, s_9 - coalesce(lag(s_9, 20) OVER (w), s_9) AS s_9_dl, s_10 - coalesce(lag(s_10, 20) OVER (w), s_10) AS s_10_dl, s_11 - coalesce(lag(s_11, 20) OVER (w), s_11) AS s_11_dl, s_12 - coalesce(lag(s_12, 20) OVER (w), s_12) AS s_12_dl, s_13 - coalesce(lag(s_13, 20) OVER (w), s_13) AS s_13_dl, s_14 - coalesce(lag(s_14, 20) OVER (w), s_14) AS s_14_dl, s_15 - coalesce(lag(s_15, 20) OVER (w), s_15) AS s_15_dl, s_16 - coalesce(lag(s_16, 20) OVER (w), s_16) AS s_16_dl, s_17 - coalesce(lag(s_17, 20) OVER (w), s_17) AS s_17_dl, s_18 - coalesce(lag(s_18, 20) OVER (w), s_18) AS s_18_dl, s_19 - coalesce(lag(s_19, 20) OVER (w), s_19) AS s_19_dl, s_20 - coalesce(lag(s_20, 20) OVER (w), s_20) AS s_20_dl, s_21 - coalesce(lag(s_21, 20) OVER (w), s_21) AS s_21_dl
FROM cycle_readings
WINDOW w AS (PARTITION BY fleet_code, unit_nr ORDER BY time_cycles ASC NULLS FIRST, setting_1 ASC NULLS FIRST, setting_2 ASC NULLS FIRST, setting_3 ASC NULLS FIRST, s_1 ASC NULLS FIRST, s_2 ASC NULLS FIRST, s_3 ASC NULLS FIRST, s_4 ASC NULLS FIRST, s_5 ASC NULLS FIRST, s_6 ASC NULLS FIRST, s_7 ASC NULLS FIRST, s_8 ASC NULLS FIRST, s_9 ASC NULLS FIRST, s_10 ASC NULLS FIRST, s_11 ASC NULLS FIRST, s_12 ASC NULLS FIRST, s_13 ASC NULLS FIRST, s_14 ASC NULLS FIRST, s_15 ASC NULLS FIRST, s_16 ASC NULLS FIRST, s_17 ASC NULLS FIRST, s_18 ASC NULLS FIRST, s_19 ASC NULLS FIRST, s_20 ASC NULLS FIRST, s_21 ASC NULLS FIRST)
