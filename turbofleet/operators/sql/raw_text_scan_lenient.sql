-- Every non-blank cycle line; NULL where a field is absent or not numeric.
WITH tokens AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS f
  FROM cycle_text_lines
), checked AS (
  SELECT *, len(f) AS n,
         list_bool_and(list_transform(f[1:26], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numeric26
  FROM tokens
  WHERE len(f) > 0
)
SELECT file_name, line_no,
       TRY_CAST(trunc(CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[1] AS DOUBLE) END) AS INTEGER) AS engine_id,
       TRY_CAST(trunc(CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END) AS INTEGER) AS cycle,
       CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS op_setting_1,
       CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS DOUBLE) END AS op_setting_2,
       CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS op_setting_3,
       CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[6] AS DOUBLE) END AS sensor_1,
       CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[7] AS DOUBLE) END AS sensor_2,
       CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[8] AS DOUBLE) END AS sensor_3,
       CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS sensor_4,
       CASE WHEN regexp_full_match(f[10], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[10] AS DOUBLE) END AS sensor_5,
       CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[11] AS DOUBLE) END AS sensor_6,
       CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[12] AS DOUBLE) END AS sensor_7,
       CASE WHEN regexp_full_match(f[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[13] AS DOUBLE) END AS sensor_8,
       CASE WHEN regexp_full_match(f[14], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[14] AS DOUBLE) END AS sensor_9,
       CASE WHEN regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[15] AS DOUBLE) END AS sensor_10,
       CASE WHEN regexp_full_match(f[16], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[16] AS DOUBLE) END AS sensor_11,
       CASE WHEN regexp_full_match(f[17], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[17] AS DOUBLE) END AS sensor_12,
       CASE WHEN regexp_full_match(f[18], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[18] AS DOUBLE) END AS sensor_13,
       CASE WHEN regexp_full_match(f[19], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[19] AS DOUBLE) END AS sensor_14,
       CASE WHEN regexp_full_match(f[20], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[20] AS DOUBLE) END AS sensor_15,
       CASE WHEN regexp_full_match(f[21], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[21] AS DOUBLE) END AS sensor_16,
       CASE WHEN regexp_full_match(f[22], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[22] AS DOUBLE) END AS sensor_17,
       CASE WHEN regexp_full_match(f[23], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[23] AS DOUBLE) END AS sensor_18,
       CASE WHEN regexp_full_match(f[24], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[24] AS DOUBLE) END AS sensor_19,
       CASE WHEN regexp_full_match(f[25], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[25] AS DOUBLE) END AS sensor_20,
       CASE WHEN regexp_full_match(f[26], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[26] AS DOUBLE) END AS sensor_21
FROM checked
