-- Global mean kill count over the fatality count's accepted lines.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), k AS (
  SELECT TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS killed FROM l
  WHERE len(f) >= 6 AND coalesce(regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AND coalesce(regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT sum(killed) / count(*) AS avg_killed FROM k HAVING count(*) > 0
