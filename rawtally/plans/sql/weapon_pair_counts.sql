-- Lines mentioning each unordered pair of distinct weapon types.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), g AS (
  SELECT regexp_replace(replace(f[3], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, regexp_replace(replace(f[13], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS guns FROM l WHERE len(f) >= 13
), w AS (
  SELECT state, list_transform(list_transform(list_filter(list_transform(string_split(guns, '||'), lambda e: string_split(e, '::')), lambda p: len(p) >= 2 AND p[2] <> '' AND len(list_filter(p[3:], lambda y: y <> '')) = 0), lambda p: p[2]), lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS weapons FROM g
  WHERE state <> '' AND regexp_matches(guns, '[A-Za-z0-9_]')
    AND NOT contains(guns, 'Unharmed') AND NOT contains(guns, 'Subject-Suspect')
), s AS (SELECT list_sort(list_distinct(weapons)) AS ws FROM w),
a AS (SELECT ws, unnest(range(1, len(ws) + 1)) AS i FROM s),
p AS (SELECT ws[i] AS weapon_a, unnest(ws[i + 1:]) AS weapon_b FROM a)
SELECT weapon_a, weapon_b, CAST(count(*) AS BIGINT) AS n_lines FROM p GROUP BY 1, 2
