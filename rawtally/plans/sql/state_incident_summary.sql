-- Per state: incident count, fatalities, stolen-gun lines and top weapon.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), inc AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, CAST(count(*) AS BIGINT) AS n_incidents FROM l
  WHERE len(f) >= 3 AND coalesce(regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) GROUP BY 1
), kil AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, CAST(sum(TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT)) AS BIGINT) AS n_killed FROM l
  WHERE len(f) >= 6 AND coalesce(regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AND coalesce(regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) GROUP BY 1
), sto AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, CAST(count(*) AS BIGINT) AS n_stolen FROM l
  WHERE len(f) >= 12 AND contains(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'Stolen') GROUP BY 1
), g AS (
  SELECT regexp_replace(replace(f[3], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, regexp_replace(replace(f[13], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS guns FROM l WHERE len(f) >= 13
), w AS (
  SELECT state, list_transform(list_transform(list_filter(list_transform(string_split(guns, '||'), lambda e: string_split(e, '::')), lambda p: len(p) >= 2 AND p[2] <> '' AND len(list_filter(p[3:], lambda y: y <> '')) = 0), lambda p: p[2]), lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS weapons FROM g
  WHERE state <> '' AND regexp_matches(guns, '[A-Za-z0-9_]')
    AND NOT contains(guns, 'Unharmed') AND NOT contains(guns, 'Subject-Suspect')
), m AS (SELECT state, unnest(weapons) AS weapon_type FROM w),
c AS (SELECT state, weapon_type, CAST(count(*) AS BIGINT) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY weapon_type = 'Unknown', n DESC, weapon_type COLLATE "C") AS rk FROM c),
top AS (SELECT state, weapon_type AS top_weapon, CASE WHEN weapon_type = 'Unknown' THEN CAST(0 AS BIGINT) ELSE n END AS top_weapon_n FROM r WHERE rk = 1),
keys AS (SELECT state FROM inc UNION SELECT state FROM kil UNION SELECT state FROM sto UNION SELECT state FROM top)
SELECT k.state, inc.n_incidents, kil.n_killed, sto.n_stolen, top.top_weapon, top.top_weapon_n
FROM keys k LEFT JOIN inc USING (state) LEFT JOIN kil USING (state) LEFT JOIN sto USING (state) LEFT JOIN top USING (state)
