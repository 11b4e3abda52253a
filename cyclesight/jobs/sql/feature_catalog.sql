-- Ordered window-feature names per fleet: kept sensors, then each sensor's _rm, _rs, _dl.
WITH k AS (SELECT fleet_code, list_filter([CASE WHEN sd_s_1 IS NOT NULL AND NOT isnan(sd_s_1) AND sd_s_1 > 1e-6 THEN 's_1' END, CASE WHEN sd_s_2 IS NOT NULL AND NOT isnan(sd_s_2) AND sd_s_2 > 1e-6 THEN 's_2' END, CASE WHEN sd_s_3 IS NOT NULL AND NOT isnan(sd_s_3) AND sd_s_3 > 1e-6 THEN 's_3' END, CASE WHEN sd_s_4 IS NOT NULL AND NOT isnan(sd_s_4) AND sd_s_4 > 1e-6 THEN 's_4' END, CASE WHEN sd_s_5 IS NOT NULL AND NOT isnan(sd_s_5) AND sd_s_5 > 1e-6 THEN 's_5' END, CASE WHEN sd_s_6 IS NOT NULL AND NOT isnan(sd_s_6) AND sd_s_6 > 1e-6 THEN 's_6' END, CASE WHEN sd_s_7 IS NOT NULL AND NOT isnan(sd_s_7) AND sd_s_7 > 1e-6 THEN 's_7' END, CASE WHEN sd_s_8 IS NOT NULL AND NOT isnan(sd_s_8) AND sd_s_8 > 1e-6 THEN 's_8' END, CASE WHEN sd_s_9 IS NOT NULL AND NOT isnan(sd_s_9) AND sd_s_9 > 1e-6 THEN 's_9' END, CASE WHEN sd_s_10 IS NOT NULL AND NOT isnan(sd_s_10) AND sd_s_10 > 1e-6 THEN 's_10' END, CASE WHEN sd_s_11 IS NOT NULL AND NOT isnan(sd_s_11) AND sd_s_11 > 1e-6 THEN 's_11' END, CASE WHEN sd_s_12 IS NOT NULL AND NOT isnan(sd_s_12) AND sd_s_12 > 1e-6 THEN 's_12' END, CASE WHEN sd_s_13 IS NOT NULL AND NOT isnan(sd_s_13) AND sd_s_13 > 1e-6 THEN 's_13' END, CASE WHEN sd_s_14 IS NOT NULL AND NOT isnan(sd_s_14) AND sd_s_14 > 1e-6 THEN 's_14' END, CASE WHEN sd_s_15 IS NOT NULL AND NOT isnan(sd_s_15) AND sd_s_15 > 1e-6 THEN 's_15' END, CASE WHEN sd_s_16 IS NOT NULL AND NOT isnan(sd_s_16) AND sd_s_16 > 1e-6 THEN 's_16' END, CASE WHEN sd_s_17 IS NOT NULL AND NOT isnan(sd_s_17) AND sd_s_17 > 1e-6 THEN 's_17' END, CASE WHEN sd_s_18 IS NOT NULL AND NOT isnan(sd_s_18) AND sd_s_18 > 1e-6 THEN 's_18' END, CASE WHEN sd_s_19 IS NOT NULL AND NOT isnan(sd_s_19) AND sd_s_19 > 1e-6 THEN 's_19' END, CASE WHEN sd_s_20 IS NOT NULL AND NOT isnan(sd_s_20) AND sd_s_20 > 1e-6 THEN 's_20' END, CASE WHEN sd_s_21 IS NOT NULL AND NOT isnan(sd_s_21) AND sd_s_21 > 1e-6 THEN 's_21' END], lambda x: x IS NOT NULL) AS keep_sensors
           FROM (SELECT fleet_code, stddev_samp(s_1) AS sd_s_1, stddev_samp(s_2) AS sd_s_2, stddev_samp(s_3) AS sd_s_3, stddev_samp(s_4) AS sd_s_4, stddev_samp(s_5) AS sd_s_5, stddev_samp(s_6) AS sd_s_6, stddev_samp(s_7) AS sd_s_7, stddev_samp(s_8) AS sd_s_8, stddev_samp(s_9) AS sd_s_9, stddev_samp(s_10) AS sd_s_10, stddev_samp(s_11) AS sd_s_11, stddev_samp(s_12) AS sd_s_12, stddev_samp(s_13) AS sd_s_13, stddev_samp(s_14) AS sd_s_14, stddev_samp(s_15) AS sd_s_15, stddev_samp(s_16) AS sd_s_16, stddev_samp(s_17) AS sd_s_17, stddev_samp(s_18) AS sd_s_18, stddev_samp(s_19) AS sd_s_19, stddev_samp(s_20) AS sd_s_20, stddev_samp(s_21) AS sd_s_21 FROM cycle_readings GROUP BY fleet_code)),
f AS (SELECT fleet_code, list_concat(keep_sensors,
        flatten(list_transform(keep_sensors, lambda c: [c || '_rm', c || '_rs', c || '_dl']))) AS feats FROM k)
SELECT fleet_code, CAST(generate_subscripts(feats, 1) AS INTEGER) AS position, unnest(feats) AS feature FROM f
