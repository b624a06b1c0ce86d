-- All accepted readings with ids offset by 1000 x file position.
WITH tokens AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS f
  FROM cycle_text_lines
), checked AS (
  SELECT *, len(f) AS n,
         list_bool_and(list_transform(f[1:26], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numeric26
  FROM tokens
  WHERE len(f) > 0
), accepted AS (
  SELECT file_name, line_no,
         CAST(regexp_extract(file_name, '^([0-9]{5})', 1) AS INTEGER) AS position,
         TRY_CAST(trunc(TRY_CAST(f[1] AS DOUBLE)) AS INTEGER) AS engine_id,
       TRY_CAST(trunc(TRY_CAST(f[2] AS DOUBLE)) AS INTEGER) AS cycle,
       TRY_CAST(f[3] AS DOUBLE) AS op_setting_1,
       TRY_CAST(f[4] AS DOUBLE) AS op_setting_2,
       TRY_CAST(f[5] AS DOUBLE) AS op_setting_3,
       TRY_CAST(f[6] AS DOUBLE) AS sensor_1,
       TRY_CAST(f[7] AS DOUBLE) AS sensor_2,
       TRY_CAST(f[8] AS DOUBLE) AS sensor_3,
       TRY_CAST(f[9] AS DOUBLE) AS sensor_4,
       TRY_CAST(f[10] AS DOUBLE) AS sensor_5,
       TRY_CAST(f[11] AS DOUBLE) AS sensor_6,
       TRY_CAST(f[12] AS DOUBLE) AS sensor_7,
       TRY_CAST(f[13] AS DOUBLE) AS sensor_8,
       TRY_CAST(f[14] AS DOUBLE) AS sensor_9,
       TRY_CAST(f[15] AS DOUBLE) AS sensor_10,
       TRY_CAST(f[16] AS DOUBLE) AS sensor_11,
       TRY_CAST(f[17] AS DOUBLE) AS sensor_12,
       TRY_CAST(f[18] AS DOUBLE) AS sensor_13,
       TRY_CAST(f[19] AS DOUBLE) AS sensor_14,
       TRY_CAST(f[20] AS DOUBLE) AS sensor_15,
       TRY_CAST(f[21] AS DOUBLE) AS sensor_16,
       TRY_CAST(f[22] AS DOUBLE) AS sensor_17,
       TRY_CAST(f[23] AS DOUBLE) AS sensor_18,
       TRY_CAST(f[24] AS DOUBLE) AS sensor_19,
       TRY_CAST(f[25] AS DOUBLE) AS sensor_20,
       TRY_CAST(f[26] AS DOUBLE) AS sensor_21
  FROM checked
  WHERE n >= 26 AND numeric26
), fleet AS (
  SELECT file_name, line_no, position,
         CAST(engine_id + 1000 * position AS INTEGER) AS engine_id,
         cycle, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21
  FROM accepted
)
SELECT * FROM fleet
