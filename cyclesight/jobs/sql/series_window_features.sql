-- Per-unit window features of every sensor: raw value, 20-row rolling mean and
-- sample deviation, and the change against the value 20 rows back.
SELECT fleet_code, unit_nr, time_cycles, s_1, s_2, s_3, s_4, s_5, s_6, s_7, s_8, s_9, s_10, s_11, s_12, s_13, s_14, s_15, s_16, s_17, s_18, s_19, s_20, s_21, avg(s_1) OVER f AS s_1_rm, coalesce(stddev_samp(s_1) OVER f, 0.0) AS s_1_rs, s_1 - coalesce(lag(s_1, 20) OVER w, s_1) AS s_1_dl, avg(s_2) OVER f AS s_2_rm, coalesce(stddev_samp(s_2) OVER f, 0.0) AS s_2_rs, s_2 - coalesce(lag(s_2, 20) OVER w, s_2) AS s_2_dl, avg(s_3) OVER f AS s_3_rm, coalesce(stddev_samp(s_3) OVER f, 0.0) AS s_3_rs, s_3 - coalesce(lag(s_3, 20) OVER w, s_3) AS s_3_dl, avg(s_4) OVER f AS s_4_rm, coalesce(stddev_samp(s_4) OVER f, 0.0) AS s_4_rs, s_4 - coalesce(lag(s_4, 20) OVER w, s_4) AS s_4_dl, avg(s_5) OVER f AS s_5_rm, coalesce(stddev_samp(s_5) OVER f, 0.0) AS s_5_rs, s_5 - coalesce(lag(s_5, 20) OVER w, s_5) AS s_5_dl, avg(s_6) OVER f AS s_6_rm, coalesce(stddev_samp(s_6) OVER f, 0.0) AS s_6_rs, s_6 - coalesce(lag(s_6, 20) OVER w, s_6) AS s_6_dl, avg(s_7) OVER f AS s_7_rm, coalesce(stddev_samp(s_7) OVER f, 0.0) AS s_7_rs, s_7 - coalesce(lag(s_7, 20) OVER w, s_7) AS s_7_dl, avg(s_8) OVER f AS s_8_rm, coalesce(stddev_samp(s_8) OVER f, 0.0) AS s_8_rs, s_8 - coalesce(lag(s_8, 20) OVER w, s_8) AS s_8_dl, avg(s_9) OVER f AS s_9_rm, coalesce(stddev_samp(s_9) OVER f, 0.0) AS s_9_rs, s_9 - coalesce(lag(s_9, 20) OVER w, s_9) AS s_9_dl, avg(s_10) OVER f AS s_10_rm, coalesce(stddev_samp(s_10) OVER f, 0.0) AS s_10_rs, s_10 - coalesce(lag(s_10, 20) OVER w, s_10) AS s_10_dl, avg(s_11) OVER f AS s_11_rm, coalesce(stddev_samp(s_11) OVER f, 0.0) AS s_11_rs, s_11 - coalesce(lag(s_11, 20) OVER w, s_11) AS s_11_dl, avg(s_12) OVER f AS s_12_rm, coalesce(stddev_samp(s_12) OVER f, 0.0) AS s_12_rs, s_12 - coalesce(lag(s_12, 20) OVER w, s_12) AS s_12_dl, avg(s_13) OVER f AS s_13_rm, coalesce(stddev_samp(s_13) OVER f, 0.0) AS s_13_rs, s_13 - coalesce(lag(s_13, 20) OVER w, s_13) AS s_13_dl, avg(s_14) OVER f AS s_14_rm, coalesce(stddev_samp(s_14) OVER f, 0.0) AS s_14_rs, s_14 - coalesce(lag(s_14, 20) OVER w, s_14) AS s_14_dl, avg(s_15) OVER f AS s_15_rm, coalesce(stddev_samp(s_15) OVER f, 0.0) AS s_15_rs, s_15 - coalesce(lag(s_15, 20) OVER w, s_15) AS s_15_dl, avg(s_16) OVER f AS s_16_rm, coalesce(stddev_samp(s_16) OVER f, 0.0) AS s_16_rs, s_16 - coalesce(lag(s_16, 20) OVER w, s_16) AS s_16_dl, avg(s_17) OVER f AS s_17_rm, coalesce(stddev_samp(s_17) OVER f, 0.0) AS s_17_rs, s_17 - coalesce(lag(s_17, 20) OVER w, s_17) AS s_17_dl, avg(s_18) OVER f AS s_18_rm, coalesce(stddev_samp(s_18) OVER f, 0.0) AS s_18_rs, s_18 - coalesce(lag(s_18, 20) OVER w, s_18) AS s_18_dl, avg(s_19) OVER f AS s_19_rm, coalesce(stddev_samp(s_19) OVER f, 0.0) AS s_19_rs, s_19 - coalesce(lag(s_19, 20) OVER w, s_19) AS s_19_dl, avg(s_20) OVER f AS s_20_rm, coalesce(stddev_samp(s_20) OVER f, 0.0) AS s_20_rs, s_20 - coalesce(lag(s_20, 20) OVER w, s_20) AS s_20_dl, avg(s_21) OVER f AS s_21_rm, coalesce(stddev_samp(s_21) OVER f, 0.0) AS s_21_rs, s_21 - coalesce(lag(s_21, 20) OVER w, s_21) AS s_21_dl
FROM cycle_readings
WINDOW w AS (PARTITION BY fleet_code, unit_nr ORDER BY time_cycles ASC NULLS FIRST, setting_1 ASC NULLS FIRST, setting_2 ASC NULLS FIRST, setting_3 ASC NULLS FIRST, s_1 ASC NULLS FIRST, s_2 ASC NULLS FIRST, s_3 ASC NULLS FIRST, s_4 ASC NULLS FIRST, s_5 ASC NULLS FIRST, s_6 ASC NULLS FIRST, s_7 ASC NULLS FIRST, s_8 ASC NULLS FIRST, s_9 ASC NULLS FIRST, s_10 ASC NULLS FIRST, s_11 ASC NULLS FIRST, s_12 ASC NULLS FIRST, s_13 ASC NULLS FIRST, s_14 ASC NULLS FIRST, s_15 ASC NULLS FIRST, s_16 ASC NULLS FIRST, s_17 ASC NULLS FIRST, s_18 ASC NULLS FIRST, s_19 ASC NULLS FIRST, s_20 ASC NULLS FIRST, s_21 ASC NULLS FIRST),
       f AS (PARTITION BY fleet_code, unit_nr ORDER BY time_cycles ASC NULLS FIRST, setting_1 ASC NULLS FIRST, setting_2 ASC NULLS FIRST, setting_3 ASC NULLS FIRST, s_1 ASC NULLS FIRST, s_2 ASC NULLS FIRST, s_3 ASC NULLS FIRST, s_4 ASC NULLS FIRST, s_5 ASC NULLS FIRST, s_6 ASC NULLS FIRST, s_7 ASC NULLS FIRST, s_8 ASC NULLS FIRST, s_9 ASC NULLS FIRST, s_10 ASC NULLS FIRST, s_11 ASC NULLS FIRST, s_12 ASC NULLS FIRST, s_13 ASC NULLS FIRST, s_14 ASC NULLS FIRST, s_15 ASC NULLS FIRST, s_16 ASC NULLS FIRST, s_17 ASC NULLS FIRST, s_18 ASC NULLS FIRST, s_19 ASC NULLS FIRST, s_20 ASC NULLS FIRST, s_21 ASC NULLS FIRST ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
