-- Mean kill count per weapon mention (packed values of field 12).
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), m AS (
  SELECT TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS killed, unnest(list_transform(list_filter(list_transform(string_split(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '||'), lambda e: string_split(e, '::')), lambda p: len(p) >= 2 AND p[2] <> '' AND len(list_filter(p[3:], lambda y: y <> '')) = 0), lambda p: p[2])) AS w
  FROM l WHERE len(f) >= 13 AND coalesce(regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT regexp_replace(w, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS weapon_type, avg(killed) AS avg_killed FROM m GROUP BY 1
