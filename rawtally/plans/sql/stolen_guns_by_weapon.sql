-- Guns by weapon type and stolen status, pairing the two packed lists by index.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines
  WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), u AS (
  SELECT regexp_replace(replace(f[12], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS st,
         regexp_replace(replace(f[13], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ty,
         row_number() OVER () AS line_no
  FROM l WHERE len(f) >= 13
), s AS (
  SELECT line_no, string_split(e, '::') AS p FROM (SELECT line_no, unnest(string_split(st, '||')) AS e FROM u)
), t AS (
  SELECT line_no, string_split(e, '::') AS p FROM (SELECT line_no, unnest(string_split(ty, '||')) AS e FROM u)
), s2 AS (
  SELECT line_no, regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS i,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS status
  FROM s WHERE len(p) = 2
), t2 AS (
  SELECT line_no, regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS i,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS weapon_type
  FROM t WHERE len(p) = 2
)
SELECT t2.weapon_type, s2.status, CAST(count(*) AS BIGINT) AS n_guns
FROM t2 JOIN s2 ON t2.line_no = s2.line_no AND t2.i = s2.i
WHERE t2.weapon_type <> '' AND s2.status <> ''
GROUP BY 1, 2
