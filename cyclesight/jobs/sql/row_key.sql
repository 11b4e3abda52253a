-- Numeric row key: unit * 100000 + cycle.
SELECT fleet_code, unit_nr, time_cycles, unit_nr * 100000 + time_cycles AS row_id FROM cycle_readings
