-- Best time and rows per second per (sweep, trimmed worker label).
SELECT sweep_id, trim(workers) AS workers, max(rows) AS rows, round_even(min(elapsed_s), 2) AS time_s,
       CAST(floor(max(rows) / min(elapsed_s)) AS BIGINT) AS throughput_rows_s, count(elapsed_s) AS passes
FROM scoring_runs WHERE elapsed_s IS NOT NULL GROUP BY sweep_id, trim(workers)
