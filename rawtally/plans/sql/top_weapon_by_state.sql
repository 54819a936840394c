-- Top non-'Unknown' weapon per state (ties by name); 'Unknown'-only states give 0.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), g AS (
  SELECT regexp_replace(replace(f[3], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, regexp_replace(replace(f[13], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS guns FROM l WHERE len(f) >= 13
), w AS (
  SELECT state, list_transform(list_transform(list_filter(list_transform(string_split(guns, '||'), lambda e: string_split(e, '::')), lambda p: len(p) >= 2 AND p[2] <> '' AND len(list_filter(p[3:], lambda y: y <> '')) = 0), lambda p: p[2]), lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS weapons FROM g
  WHERE state <> '' AND regexp_matches(guns, '[A-Za-z0-9_]')
    AND NOT contains(guns, 'Unharmed') AND NOT contains(guns, 'Subject-Suspect')
), m AS (SELECT state, unnest(weapons) AS weapon_type FROM w),
c AS (SELECT state, weapon_type, CAST(count(*) AS BIGINT) AS n FROM m GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY weapon_type = 'Unknown', n DESC, weapon_type COLLATE "C") AS rk FROM c
)
SELECT state, weapon_type, CASE WHEN weapon_type = 'Unknown' THEN CAST(0 AS BIGINT) ELSE n END AS n FROM r WHERE rk = 1
