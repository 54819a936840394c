-- Accepted lines per state and month of a valid YYYY-MM-DD incident date.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), q AS (
  SELECT f, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state FROM l WHERE len(f) >= 3 AND coalesce(regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT state, substr(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 7) AS month, CAST(count(*) AS BIGINT) AS n_incidents FROM q
WHERE regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
