-- Valid delivered lines as typed telemetry rows.
WITH t AS (
  SELECT source_file, line_no, value,
         regexp_replace(regexp_replace(source_file, '^.*/', ''), '^train_|[.]txt$', '', 'g') AS fleet_code,
         regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS stripped
  FROM cycle_lines),
s AS (SELECT *, regexp_split_to_array(stripped, '[ \t\r]+') AS tok FROM t WHERE stripped <> ''),
n AS (SELECT source_file, line_no, value, fleet_code, len(tok) AS ntok,
        CASE WHEN regexp_full_match(tok[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[1] AS DOUBLE) WHEN regexp_full_match(lower(tok[1]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[1]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[1]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v0, CASE WHEN regexp_full_match(tok[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[2] AS DOUBLE) WHEN regexp_full_match(lower(tok[2]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[2]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[2]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v1, CASE WHEN regexp_full_match(tok[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[3] AS DOUBLE) WHEN regexp_full_match(lower(tok[3]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[3]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[3]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v2, CASE WHEN regexp_full_match(tok[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[4] AS DOUBLE) WHEN regexp_full_match(lower(tok[4]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[4]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[4]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v3, CASE WHEN regexp_full_match(tok[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[5] AS DOUBLE) WHEN regexp_full_match(lower(tok[5]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[5]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[5]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v4, CASE WHEN regexp_full_match(tok[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[6] AS DOUBLE) WHEN regexp_full_match(lower(tok[6]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[6]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[6]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v5, CASE WHEN regexp_full_match(tok[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[7] AS DOUBLE) WHEN regexp_full_match(lower(tok[7]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[7]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[7]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v6, CASE WHEN regexp_full_match(tok[8], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[8] AS DOUBLE) WHEN regexp_full_match(lower(tok[8]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[8]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[8]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v7, CASE WHEN regexp_full_match(tok[9], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[9] AS DOUBLE) WHEN regexp_full_match(lower(tok[9]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[9]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[9]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v8, CASE WHEN regexp_full_match(tok[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[10] AS DOUBLE) WHEN regexp_full_match(lower(tok[10]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[10]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[10]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v9, CASE WHEN regexp_full_match(tok[11], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[11] AS DOUBLE) WHEN regexp_full_match(lower(tok[11]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[11]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[11]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v10, CASE WHEN regexp_full_match(tok[12], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[12] AS DOUBLE) WHEN regexp_full_match(lower(tok[12]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[12]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[12]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v11, CASE WHEN regexp_full_match(tok[13], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[13] AS DOUBLE) WHEN regexp_full_match(lower(tok[13]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[13]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[13]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v12, CASE WHEN regexp_full_match(tok[14], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[14] AS DOUBLE) WHEN regexp_full_match(lower(tok[14]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[14]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[14]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v13, CASE WHEN regexp_full_match(tok[15], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[15] AS DOUBLE) WHEN regexp_full_match(lower(tok[15]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[15]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[15]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v14, CASE WHEN regexp_full_match(tok[16], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[16] AS DOUBLE) WHEN regexp_full_match(lower(tok[16]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[16]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[16]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v15, CASE WHEN regexp_full_match(tok[17], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[17] AS DOUBLE) WHEN regexp_full_match(lower(tok[17]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[17]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[17]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v16, CASE WHEN regexp_full_match(tok[18], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[18] AS DOUBLE) WHEN regexp_full_match(lower(tok[18]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[18]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[18]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v17, CASE WHEN regexp_full_match(tok[19], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[19] AS DOUBLE) WHEN regexp_full_match(lower(tok[19]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[19]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[19]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v18, CASE WHEN regexp_full_match(tok[20], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[20] AS DOUBLE) WHEN regexp_full_match(lower(tok[20]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[20]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[20]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v19, CASE WHEN regexp_full_match(tok[21], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[21] AS DOUBLE) WHEN regexp_full_match(lower(tok[21]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[21]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[21]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v20, CASE WHEN regexp_full_match(tok[22], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[22] AS DOUBLE) WHEN regexp_full_match(lower(tok[22]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[22]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[22]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v21, CASE WHEN regexp_full_match(tok[23], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[23] AS DOUBLE) WHEN regexp_full_match(lower(tok[23]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[23]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[23]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v22, CASE WHEN regexp_full_match(tok[24], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[24] AS DOUBLE) WHEN regexp_full_match(lower(tok[24]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[24]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[24]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v23, CASE WHEN regexp_full_match(tok[25], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[25] AS DOUBLE) WHEN regexp_full_match(lower(tok[25]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[25]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[25]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v24, CASE WHEN regexp_full_match(tok[26], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[26] AS DOUBLE) WHEN regexp_full_match(lower(tok[26]), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(tok[26]), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(tok[26]), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS v25
      FROM s),
p AS (SELECT *,
        v0 IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL AND v8 IS NOT NULL AND v9 IS NOT NULL AND v10 IS NOT NULL AND v11 IS NOT NULL AND v12 IS NOT NULL AND v13 IS NOT NULL AND v14 IS NOT NULL AND v15 IS NOT NULL AND v16 IS NOT NULL AND v17 IS NOT NULL AND v18 IS NOT NULL AND v19 IS NOT NULL AND v20 IS NOT NULL AND v21 IS NOT NULL AND v22 IS NOT NULL AND v23 IS NOT NULL AND v24 IS NOT NULL AND v25 IS NOT NULL AS numeric_ok,
        NOT (isnan(v0) OR isinf(v0) OR isnan(v1) OR isinf(v1)) AS keys_ok
      FROM n)
SELECT source_file, line_no, fleet_code, CASE WHEN isnan(v0) OR isinf(v0) THEN NULL ELSE CAST(trunc(v0) AS BIGINT) END AS unit_nr, CASE WHEN isnan(v1) OR isinf(v1) THEN NULL ELSE CAST(trunc(v1) AS BIGINT) END AS time_cycles, v2 AS setting_1, v3 AS setting_2, v4 AS setting_3, v5 AS s_1, v6 AS s_2, v7 AS s_3, v8 AS s_4, v9 AS s_5, v10 AS s_6, v11 AS s_7, v12 AS s_8, v13 AS s_9, v14 AS s_10, v15 AS s_11, v16 AS s_12, v17 AS s_13, v18 AS s_14, v19 AS s_15, v20 AS s_16, v21 AS s_17, v22 AS s_18, v23 AS s_19, v24 AS s_20, v25 AS s_21 FROM p WHERE ntok >= 26 AND numeric_ok AND keys_ok
