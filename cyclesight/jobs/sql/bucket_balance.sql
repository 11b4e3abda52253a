-- Rows and distinct units per model group under both bucket schemes (row hash, unit mod 4).
-- Row-hash buckets use the Murmur3 chain below (constants 0xcc9e2d51, 0x1b873593, 0xe6546b64,
-- 0x85ebca6b, 0xc2b2ae35).
WITH r AS (SELECT fleet_code, unit_nr, time_cycles, unit_nr * 100000 + time_cycles AS row_id FROM cycle_readings),
s0 AS (SELECT *, CAST(row_id & 4294967295 AS UBIGINT) AS lo, CAST((row_id >> 32) & 4294967295 AS UBIGINT) AS hi FROM r),
s1 AS (SELECT *, CAST((lo * 3432918353) % 4294967296 AS UBIGINT) AS k1a FROM s0),
s2 AS (SELECT *, CAST(((k1a << 15) | (k1a >> 17)) & 4294967295 AS UBIGINT) AS k1b FROM s1),
s3 AS (SELECT *, CAST((k1b * 461845907) % 4294967296 AS UBIGINT) AS k1c FROM s2),
s4 AS (SELECT *, CAST(xor(42::UBIGINT, k1c) AS UBIGINT) AS h1a FROM s3),
s5 AS (SELECT *, CAST(((h1a << 13) | (h1a >> 19)) & 4294967295 AS UBIGINT) AS h1b FROM s4),
s6 AS (SELECT *, CAST((h1b * 5 + 3864292196) % 4294967296 AS UBIGINT) AS h1c FROM s5),
s7 AS (SELECT *, CAST((hi * 3432918353) % 4294967296 AS UBIGINT) AS k2a FROM s6),
s8 AS (SELECT *, CAST(((k2a << 15) | (k2a >> 17)) & 4294967295 AS UBIGINT) AS k2b FROM s7),
s9 AS (SELECT *, CAST((k2b * 461845907) % 4294967296 AS UBIGINT) AS k2c FROM s8),
s10 AS (SELECT *, CAST(xor(h1c, k2c) AS UBIGINT) AS h2a FROM s9),
s11 AS (SELECT *, CAST(((h2a << 13) | (h2a >> 19)) & 4294967295 AS UBIGINT) AS h2b FROM s10),
s12 AS (SELECT *, CAST((h2b * 5 + 3864292196) % 4294967296 AS UBIGINT) AS h2c FROM s11),
s13 AS (SELECT *, CAST(xor(h2c, 8::UBIGINT) AS UBIGINT) AS f1a FROM s12),
s14 AS (SELECT *, CAST(xor(f1a, f1a >> 16) AS UBIGINT) AS f1b FROM s13),
s15 AS (SELECT *, CAST((f1b * 2246822507) % 4294967296 AS UBIGINT) AS f1c FROM s14),
s16 AS (SELECT *, CAST(xor(f1c, f1c >> 13) AS UBIGINT) AS f1d FROM s15),
s17 AS (SELECT *, CAST((f1d * 3266489909) % 4294967296 AS UBIGINT) AS f1e FROM s16),
s18 AS (SELECT *, CAST(xor(f1e, f1e >> 16) AS UBIGINT) AS f1f FROM s17),
s19 AS (SELECT *, CAST((42::UBIGINT * 3432918353) % 4294967296 AS UBIGINT) AS k3a FROM s18),
s20 AS (SELECT *, CAST(((k3a << 15) | (k3a >> 17)) & 4294967295 AS UBIGINT) AS k3b FROM s19),
s21 AS (SELECT *, CAST((k3b * 461845907) % 4294967296 AS UBIGINT) AS k3c FROM s20),
s22 AS (SELECT *, CAST(xor(f1f, k3c) AS UBIGINT) AS h3a FROM s21),
s23 AS (SELECT *, CAST(((h3a << 13) | (h3a >> 19)) & 4294967295 AS UBIGINT) AS h3b FROM s22),
s24 AS (SELECT *, CAST((h3b * 5 + 3864292196) % 4294967296 AS UBIGINT) AS h3c FROM s23),
s25 AS (SELECT *, CAST(xor(h3c, 4::UBIGINT) AS UBIGINT) AS f2a FROM s24),
s26 AS (SELECT *, CAST(xor(f2a, f2a >> 16) AS UBIGINT) AS f2b FROM s25),
s27 AS (SELECT *, CAST((f2b * 2246822507) % 4294967296 AS UBIGINT) AS f2c FROM s26),
s28 AS (SELECT *, CAST(xor(f2c, f2c >> 13) AS UBIGINT) AS f2d FROM s27),
s29 AS (SELECT *, CAST((f2d * 3266489909) % 4294967296 AS UBIGINT) AS f2e FROM s28),
s30 AS (SELECT *, CAST(xor(f2e, f2e >> 16) AS UBIGINT) AS f2f FROM s29),
hashed AS (SELECT fleet_code, unit_nr, time_cycles, row_id, CAST(CASE WHEN f2f >= 2147483648 THEN CAST(f2f AS BIGINT) - 4294967296 ELSE CAST(f2f AS BIGINT) END AS BIGINT) AS h FROM s30)
, g AS (SELECT fleet_code, unit_nr, 'row_hash' AS scheme, CAST(abs(h) % 4 AS INTEGER) AS bucket FROM hashed
UNION ALL SELECT fleet_code, unit_nr, 'unit', CAST(((unit_nr % 4) + 4) % 4 AS INTEGER) FROM cycle_readings)
SELECT fleet_code, scheme, bucket, count(*) AS rows, count(DISTINCT unit_nr) AS units FROM g GROUP BY ALL
