-- Per file: header, accepted and rejected lines by reason.
WITH l AS (
  SELECT path, line, string_split(line, ',') AS f FROM incident_lines
), r AS (
  SELECT path, CASE WHEN NOT NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id')) THEN 'header' ELSE coalesce(CASE WHEN len(f) < 6 THEN 'short'
            WHEN NOT coalesce(regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_id'
            WHEN regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty_killed'
            WHEN NOT coalesce(regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_killed' END, 'accepted') END AS r FROM l
)
SELECT path, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE r = 'header') AS BIGINT) AS n_header,
  CAST(count(*) FILTER (WHERE r = 'accepted') AS BIGINT) AS n_accepted,
  CAST(count(*) FILTER (WHERE r = 'short') AS BIGINT) AS n_short,
  CAST(count(*) FILTER (WHERE r = 'bad_id') AS BIGINT) AS n_bad_id,
  CAST(count(*) FILTER (WHERE r = 'empty_killed') AS BIGINT) AS n_empty_killed,
  CAST(count(*) FILTER (WHERE r = 'bad_killed') AS BIGINT) AS n_bad_killed
FROM r GROUP BY path
