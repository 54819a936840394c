-- The five cities with the most accepted lines per state.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), c AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city_or_county, CAST(count(*) AS BIGINT) AS n FROM l
  WHERE len(f) >= 4 AND coalesce(regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AND regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
  GROUP BY 1, 2
), r AS (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY n DESC, city_or_county COLLATE "C") AS INTEGER) AS rank, city_or_county, n FROM c
)
SELECT state, rank, city_or_county, n FROM r WHERE rank <= 5
