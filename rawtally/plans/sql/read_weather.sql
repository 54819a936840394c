-- Month, temperature, wind and status of every weather line.
WITH w AS (
  SELECT path, "offset", string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM weather_lines
), s AS (
  SELECT path, "offset", f[3] AS month, regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt, regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS wt,
    CASE WHEN len(f) < 11 THEN 'short'
         WHEN NOT (regexp_full_match(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NaN') THEN 'bad_temp'
         WHEN NOT (regexp_full_match(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NaN') THEN 'bad_wind'
         ELSE 'ok' END AS status
  FROM w
)
SELECT path, "offset", month,
       CASE WHEN status = 'ok' AND tt <> 'NaN' THEN TRY_CAST(tt AS DOUBLE) END AS temp,
       CASE WHEN status = 'ok' AND wt <> 'NaN' THEN TRY_CAST(wt AS DOUBLE) END AS wind, status
FROM s
