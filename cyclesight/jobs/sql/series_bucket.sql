-- Whole-unit model bucket: unit mod 4, non-negative.
SELECT DISTINCT fleet_code, unit_nr, CAST(((unit_nr % 4) + 4) % 4 AS INTEGER) AS eng_part FROM cycle_readings
