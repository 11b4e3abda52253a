-- Sample stddev of each sensor over the same frame, 0 below two values.
SELECT fleet_code, unit_nr, time_cycles, coalesce(stddev_samp(s_1) OVER w, 0.0) AS s_1_rs, coalesce(stddev_samp(s_2) OVER w, 0.0) AS s_2_rs, coalesce(stddev_samp(s_3) OVER w, 0.0) AS s_3_rs, coalesce(stddev_samp(s_4) OVER w, 0.0) AS s_4_rs, coalesce(stddev_samp(s_5) OVER w, 0.0) AS s_5_rs, coalesce(stddev_samp(s_6) OVER w, 0.0) AS s_6_rs, coalesce(stddev_samp(s_7) OVER w, 0.0) AS s_7_rs, coalesce(stddev_samp(s_8) OVER w, 0.0) AS s_8_rs, coalesce(stddev_samp(s_9) OVER w, 0.0) AS s_9_rs, coalesce(stddev_samp(s_10) OVER w, 0.0) AS s_10_rs, coalesce(stddev_samp(s_11) OVER w, 0.0) AS s_11_rs, coalesce(stddev_samp(s_12) OVER w, 0.0) AS s_12_rs, coalesce(stddev_samp(s_13) OVER w, 0.0) AS s_13_rs, coalesce(stddev_samp(s_14) OVER w, 0.0) AS s_14_rs, coalesce(stddev_samp(s_15) OVER w, 0.0) AS s_15_rs, coalesce(stddev_samp(s_16) OVER w, 0.0) AS s_16_rs, coalesce(stddev_samp(s_17) OVER w, 0.0) AS s_17_rs, coalesce(stddev_samp(s_18) OVER w, 0.0) AS s_18_rs, coalesce(stddev_samp(s_19) OVER w, 0.0) AS s_19_rs, coalesce(stddev_samp(s_20) OVER w, 0.0) AS s_20_rs, coalesce(stddev_samp(s_21) OVER w, 0.0) AS s_21_rs
FROM cycle_readings
WINDOW w AS (PARTITION BY fleet_code, unit_nr ORDER BY time_cycles ASC NULLS FIRST, setting_1 ASC NULLS FIRST, setting_2 ASC NULLS FIRST, setting_3 ASC NULLS FIRST, s_1 ASC NULLS FIRST, s_2 ASC NULLS FIRST, s_3 ASC NULLS FIRST, s_4 ASC NULLS FIRST, s_5 ASC NULLS FIRST, s_6 ASC NULLS FIRST, s_7 ASC NULLS FIRST, s_8 ASC NULLS FIRST, s_9 ASC NULLS FIRST, s_10 ASC NULLS FIRST, s_11 ASC NULLS FIRST, s_12 ASC NULLS FIRST, s_13 ASC NULLS FIRST, s_14 ASC NULLS FIRST, s_15 ASC NULLS FIRST, s_16 ASC NULLS FIRST, s_17 ASC NULLS FIRST, s_18 ASC NULLS FIRST, s_19 ASC NULLS FIRST, s_20 ASC NULLS FIRST, s_21 ASC NULLS FIRST ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
