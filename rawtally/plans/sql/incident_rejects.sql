-- Non-header lines the fatality count skips, with the first broken rule.
WITH l AS (
  SELECT path, "offset", line, string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), r AS (
  SELECT path, "offset", line, CASE WHEN len(f) < 6 THEN 'short'
            WHEN NOT coalesce(regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_id'
            WHEN regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty_killed'
            WHEN NOT coalesce(regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_killed' END AS reason FROM l
)
SELECT path, "offset", line, reason FROM r WHERE reason IS NOT NULL
