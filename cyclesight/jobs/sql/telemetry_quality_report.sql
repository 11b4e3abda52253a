-- Data-quality counts per fleet.
WITH d AS (SELECT fleet_code, unit_nr, time_cycles, setting_1, setting_2, setting_3, s_1, s_2, s_3, s_4, s_5, s_6, s_7, s_8, s_9, s_10, s_11, s_12, s_13, s_14, s_15, s_16, s_17, s_18, s_19, s_20, s_21, count(*) AS copies FROM cycle_readings GROUP BY ALL),
k AS (SELECT fleet_code, unit_nr, time_cycles, count(*) AS versions, sum(copies) AS copies FROM d GROUP BY ALL),
u AS (SELECT fleet_code, unit_nr, min(time_cycles) AS f, max(time_cycles) AS l, count(*) AS c FROM k GROUP BY ALL),
fl AS (SELECT fleet_code,
              sum(copies) AS rows, sum(copies) - count(*) AS repeat_rows,
              sum(CASE WHEN setting_1 IS NULL OR setting_2 IS NULL OR setting_3 IS NULL THEN copies ELSE 0 END) AS null_setting_rows,
              sum((CAST(s_1 IS NULL AS BIGINT) + CAST(s_2 IS NULL AS BIGINT) + CAST(s_3 IS NULL AS BIGINT) + CAST(s_4 IS NULL AS BIGINT) + CAST(s_5 IS NULL AS BIGINT) + CAST(s_6 IS NULL AS BIGINT) + CAST(s_7 IS NULL AS BIGINT) + CAST(s_8 IS NULL AS BIGINT) + CAST(s_9 IS NULL AS BIGINT) + CAST(s_10 IS NULL AS BIGINT) + CAST(s_11 IS NULL AS BIGINT) + CAST(s_12 IS NULL AS BIGINT) + CAST(s_13 IS NULL AS BIGINT) + CAST(s_14 IS NULL AS BIGINT) + CAST(s_15 IS NULL AS BIGINT) + CAST(s_16 IS NULL AS BIGINT) + CAST(s_17 IS NULL AS BIGINT) + CAST(s_18 IS NULL AS BIGINT) + CAST(s_19 IS NULL AS BIGINT) + CAST(s_20 IS NULL AS BIGINT) + CAST(s_21 IS NULL AS BIGINT)) * copies) AS null_sensor_cells,
              sum((CAST(s_1 IS NOT NULL AND (isnan(s_1) OR isinf(s_1)) AS BIGINT) + CAST(s_2 IS NOT NULL AND (isnan(s_2) OR isinf(s_2)) AS BIGINT) + CAST(s_3 IS NOT NULL AND (isnan(s_3) OR isinf(s_3)) AS BIGINT) + CAST(s_4 IS NOT NULL AND (isnan(s_4) OR isinf(s_4)) AS BIGINT) + CAST(s_5 IS NOT NULL AND (isnan(s_5) OR isinf(s_5)) AS BIGINT) + CAST(s_6 IS NOT NULL AND (isnan(s_6) OR isinf(s_6)) AS BIGINT) + CAST(s_7 IS NOT NULL AND (isnan(s_7) OR isinf(s_7)) AS BIGINT) + CAST(s_8 IS NOT NULL AND (isnan(s_8) OR isinf(s_8)) AS BIGINT) + CAST(s_9 IS NOT NULL AND (isnan(s_9) OR isinf(s_9)) AS BIGINT) + CAST(s_10 IS NOT NULL AND (isnan(s_10) OR isinf(s_10)) AS BIGINT) + CAST(s_11 IS NOT NULL AND (isnan(s_11) OR isinf(s_11)) AS BIGINT) + CAST(s_12 IS NOT NULL AND (isnan(s_12) OR isinf(s_12)) AS BIGINT) + CAST(s_13 IS NOT NULL AND (isnan(s_13) OR isinf(s_13)) AS BIGINT) + CAST(s_14 IS NOT NULL AND (isnan(s_14) OR isinf(s_14)) AS BIGINT) + CAST(s_15 IS NOT NULL AND (isnan(s_15) OR isinf(s_15)) AS BIGINT) + CAST(s_16 IS NOT NULL AND (isnan(s_16) OR isinf(s_16)) AS BIGINT) + CAST(s_17 IS NOT NULL AND (isnan(s_17) OR isinf(s_17)) AS BIGINT) + CAST(s_18 IS NOT NULL AND (isnan(s_18) OR isinf(s_18)) AS BIGINT) + CAST(s_19 IS NOT NULL AND (isnan(s_19) OR isinf(s_19)) AS BIGINT) + CAST(s_20 IS NOT NULL AND (isnan(s_20) OR isinf(s_20)) AS BIGINT) + CAST(s_21 IS NOT NULL AND (isnan(s_21) OR isinf(s_21)) AS BIGINT)) * copies) AS nonfinite_sensor_cells
       FROM d GROUP BY fleet_code),
fk AS (SELECT fleet_code, sum(CAST(copies > 1 AS BIGINT)) AS repeated_keys, sum(CAST(versions >= 2 AS BIGINT)) AS conflicting_keys
       FROM k GROUP BY fleet_code),
fu AS (SELECT fleet_code, count(*) AS units, sum(CAST(c < l - f + 1 AS BIGINT)) AS gap_units, sum(CAST(l <= 30 AS BIGINT)) AS short_units
       FROM u GROUP BY fleet_code)
SELECT fleet_code, rows::BIGINT AS rows, units::BIGINT AS units, repeat_rows::BIGINT AS repeat_rows,
       repeated_keys::BIGINT AS repeated_keys, conflicting_keys::BIGINT AS conflicting_keys,
       null_setting_rows::BIGINT AS null_setting_rows, null_sensor_cells::BIGINT AS null_sensor_cells,
       nonfinite_sensor_cells::BIGINT AS nonfinite_sensor_cells, gap_units::BIGINT AS gap_units, short_units::BIGINT AS short_units
FROM fl JOIN fk USING (fleet_code) JOIN fu USING (fleet_code)
