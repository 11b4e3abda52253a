-- String series key <fleet>_<unit>, one row per series.
SELECT DISTINCT fleet_code, unit_nr, fleet_code || '_' || CAST(unit_nr AS VARCHAR) AS uid FROM cycle_readings
