-- Sample stddev and non-null count of each sensor per fleet.
SELECT fleet_code, 's_1' AS sensor, stddev_samp(s_1) AS stddev, count(s_1) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_2' AS sensor, stddev_samp(s_2) AS stddev, count(s_2) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_3' AS sensor, stddev_samp(s_3) AS stddev, count(s_3) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_4' AS sensor, stddev_samp(s_4) AS stddev, count(s_4) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_5' AS sensor, stddev_samp(s_5) AS stddev, count(s_5) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_6' AS sensor, stddev_samp(s_6) AS stddev, count(s_6) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_7' AS sensor, stddev_samp(s_7) AS stddev, count(s_7) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_8' AS sensor, stddev_samp(s_8) AS stddev, count(s_8) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_9' AS sensor, stddev_samp(s_9) AS stddev, count(s_9) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_10' AS sensor, stddev_samp(s_10) AS stddev, count(s_10) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_11' AS sensor, stddev_samp(s_11) AS stddev, count(s_11) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_12' AS sensor, stddev_samp(s_12) AS stddev, count(s_12) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_13' AS sensor, stddev_samp(s_13) AS stddev, count(s_13) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_14' AS sensor, stddev_samp(s_14) AS stddev, count(s_14) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_15' AS sensor, stddev_samp(s_15) AS stddev, count(s_15) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_16' AS sensor, stddev_samp(s_16) AS stddev, count(s_16) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_17' AS sensor, stddev_samp(s_17) AS stddev, count(s_17) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_18' AS sensor, stddev_samp(s_18) AS stddev, count(s_18) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_19' AS sensor, stddev_samp(s_19) AS stddev, count(s_19) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_20' AS sensor, stddev_samp(s_20) AS stddev, count(s_20) AS non_null FROM cycle_readings GROUP BY fleet_code
UNION ALL
SELECT fleet_code, 's_21' AS sensor, stddev_samp(s_21) AS stddev, count(s_21) AS non_null FROM cycle_readings GROUP BY fleet_code
