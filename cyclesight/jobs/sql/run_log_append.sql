-- Every timing row appended twice.
SELECT * FROM scoring_runs UNION ALL SELECT * FROM scoring_runs
