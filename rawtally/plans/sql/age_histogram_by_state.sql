-- Valid ages per state in ten-year bands, 100 and above in band 100.
WITH l AS (
  SELECT path, "offset", string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), a AS (
  SELECT regexp_replace(replace(f[3], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
         list_transform(list_filter(list_transform(list_filter(list_transform(string_split(regexp_replace(replace(f[20], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '||'), lambda e: string_split(e, '::')), lambda p: len(p) >= 2 AND p[2] <> '' AND len(list_filter(p[3:], lambda y: y <> '')) = 0), lambda p: p[2]),
           lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS HUGEINT) <= 2147483647), lambda x: CAST(x AS BIGINT)) AS ages,
         list_transform(list_filter(list_transform(string_split(regexp_replace(replace(f[13], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '||'), lambda e: string_split(e, '::')), lambda p: len(p) >= 2 AND p[2] <> '' AND len(list_filter(p[3:], lambda y: y <> '')) = 0), lambda p: p[2]) AS guns
  FROM l WHERE len(f) >= 20
), p AS (SELECT state, unnest(ages) AS age FROM a)
SELECT state, CAST(least(floor(age / 10) * 10, 100) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS n_ages FROM p GROUP BY 1, 2
