-- Unbroken runs of equal tracked values per incident, in order of arrival.
WITH csv AS (
  SELECT path, "offset", ingested_at, list_transform(
    regexp_extract_all(',' || line, ',((?:[^,"]+|"[^"]*")*)', 1),
    lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substr(x, 2, len(x) - 2), '""', '"') ELSE x END
  ) AS f
  FROM incident_lines
  WHERE len(replace(line, '"', '')) % 2 = len(line) % 2 AND NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), records AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS incident_id, path, "offset", ingested_at,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS date, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city_or_county, regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS n_killed, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS n_injured
  FROM csv
), ordered AS (
  SELECT *, row(date, state, city_or_county, n_killed, n_injured)::VARCHAR AS now,
    lag(row(date, state, city_or_county, n_killed, n_injured)::VARCHAR) OVER w AS before
  FROM records WHERE incident_id IS NOT NULL
  WINDOW w AS (PARTITION BY incident_id ORDER BY ingested_at NULLS FIRST, path, "offset")
)
SELECT incident_id, CAST(row_number() OVER w AS INTEGER) AS version_no, date, state, city_or_county, n_killed, n_injured,
  ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, lead(path) OVER w IS NULL AS is_current
FROM ordered WHERE now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY incident_id ORDER BY ingested_at NULLS FIRST, path, "offset")
