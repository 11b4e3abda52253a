-- Units and rows per fleet, plus a total row whose units add the fleets' counts.
WITH f AS (SELECT fleet_code, count(DISTINCT unit_nr) AS units, count(*) AS rows FROM cycle_readings GROUP BY fleet_code)
SELECT fleet_code, units, rows FROM f
UNION ALL
SELECT NULL, sum(units)::BIGINT, sum(rows)::BIGINT FROM f
