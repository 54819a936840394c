-- Global mean temperature over lines with 9+ fields and a parsable temperature.
WITH w AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM weather_lines
), t AS (
  SELECT regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt FROM w WHERE len(f) >= 9
), ok AS (
  SELECT CASE WHEN tt = 'NaN' THEN NULL ELSE TRY_CAST(tt AS DOUBLE) END AS temp FROM t
  WHERE regexp_full_match(tt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR tt = 'NaN'
)
SELECT avg(temp) AS avg_temp FROM ok HAVING count(temp) > 0
