-- Run records in numeric order of the worker count; non-numeric labels count as 0.
WITH r AS (SELECT sweep_id, trim(workers) AS workers, max(rows) AS rows, round_even(min(elapsed_s), 2) AS time_s,
                  CAST(floor(max(rows) / min(elapsed_s)) AS BIGINT) AS throughput_rows_s
           FROM scoring_runs WHERE elapsed_s IS NOT NULL GROUP BY sweep_id, trim(workers))
SELECT sweep_id, workers,
       CAST(CASE WHEN regexp_full_match(workers, '[0-9]+') THEN CAST(workers AS INTEGER) ELSE 0 END AS INTEGER) AS workers_n,
       rows, time_s, throughput_rows_s
FROM r ORDER BY sweep_id, workers_n, workers
