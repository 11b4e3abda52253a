-- Sensors made finite: null, NaN and infinities become 0.
SELECT fleet_code, unit_nr, time_cycles, CASE WHEN s_1 IS NULL OR isnan(s_1) OR isinf(s_1) THEN 0.0 ELSE s_1 END AS s_1, CASE WHEN s_2 IS NULL OR isnan(s_2) OR isinf(s_2) THEN 0.0 ELSE s_2 END AS s_2, CASE WHEN s_3 IS NULL OR isnan(s_3) OR isinf(s_3) THEN 0.0 ELSE s_3 END AS s_3, CASE WHEN s_4 IS NULL OR isnan(s_4) OR isinf(s_4) THEN 0.0 ELSE s_4 END AS s_4, CASE WHEN s_5 IS NULL OR isnan(s_5) OR isinf(s_5) THEN 0.0 ELSE s_5 END AS s_5, CASE WHEN s_6 IS NULL OR isnan(s_6) OR isinf(s_6) THEN 0.0 ELSE s_6 END AS s_6, CASE WHEN s_7 IS NULL OR isnan(s_7) OR isinf(s_7) THEN 0.0 ELSE s_7 END AS s_7, CASE WHEN s_8 IS NULL OR isnan(s_8) OR isinf(s_8) THEN 0.0 ELSE s_8 END AS s_8, CASE WHEN s_9 IS NULL OR isnan(s_9) OR isinf(s_9) THEN 0.0 ELSE s_9 END AS s_9, CASE WHEN s_10 IS NULL OR isnan(s_10) OR isinf(s_10) THEN 0.0 ELSE s_10 END AS s_10, CASE WHEN s_11 IS NULL OR isnan(s_11) OR isinf(s_11) THEN 0.0 ELSE s_11 END AS s_11, CASE WHEN s_12 IS NULL OR isnan(s_12) OR isinf(s_12) THEN 0.0 ELSE s_12 END AS s_12, CASE WHEN s_13 IS NULL OR isnan(s_13) OR isinf(s_13) THEN 0.0 ELSE s_13 END AS s_13, CASE WHEN s_14 IS NULL OR isnan(s_14) OR isinf(s_14) THEN 0.0 ELSE s_14 END AS s_14, CASE WHEN s_15 IS NULL OR isnan(s_15) OR isinf(s_15) THEN 0.0 ELSE s_15 END AS s_15, CASE WHEN s_16 IS NULL OR isnan(s_16) OR isinf(s_16) THEN 0.0 ELSE s_16 END AS s_16, CASE WHEN s_17 IS NULL OR isnan(s_17) OR isinf(s_17) THEN 0.0 ELSE s_17 END AS s_17, CASE WHEN s_18 IS NULL OR isnan(s_18) OR isinf(s_18) THEN 0.0 ELSE s_18 END AS s_18, CASE WHEN s_19 IS NULL OR isnan(s_19) OR isinf(s_19) THEN 0.0 ELSE s_19 END AS s_19, CASE WHEN s_20 IS NULL OR isnan(s_20) OR isinf(s_20) THEN 0.0 ELSE s_20 END AS s_20, CASE WHEN s_21 IS NULL OR isnan(s_21) OR isinf(s_21) THEN 0.0 ELSE s_21 END AS s_21
FROM cycle_readings
