-- Per arrival day: files, lines, accepted lines, distinct accepted ids, late accepted lines.
WITH l AS (
  SELECT path, CAST(ingested_at AS DATE) AS arrival_day, string_split(line, ',') AS f
  FROM incident_lines
  WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), t AS (
  SELECT path, arrival_day,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_t,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS date_t,
    len(f) AS n_fields
  FROM l
), a AS (
  SELECT path, arrival_day, date_t,
    coalesce(n_fields >= 3 AND regexp_full_match(id_t, '[+-]?[0-9]+') AND TRY_CAST(id_t AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AS accepted,
    id_t
  FROM t
), b AS (
  SELECT path, arrival_day, accepted,
    CASE WHEN accepted THEN TRY_CAST(id_t AS BIGINT) END AS id,
    coalesce(accepted AND regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND date_diff('day', CAST(TRY_STRPTIME(date_t, '%Y-%m-%d') AS DATE), arrival_day) > 30, false) AS late
  FROM a
)
SELECT arrival_day, CAST(count(DISTINCT path) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS n_accepted,
       CAST(count(DISTINCT id) AS BIGINT) AS n_distinct_ids,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late_lines
FROM b GROUP BY arrival_day
