-- Killed counts of current incidents beside those of the agencies' latest reports.
WITH csv AS (
  SELECT path, "offset", ingested_at, list_transform(
    regexp_extract_all(',' || line, ',((?:[^,"]+|"[^"]*")*)', 1),
    lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substr(x, 2, len(x) - 2), '""', '"') ELSE x END
  ) AS f
  FROM incident_lines
  WHERE len(replace(line, '"', '')) % 2 = len(line) % 2 AND NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), reports_csv AS (
  SELECT path, "offset", list_transform(
    regexp_extract_all(',' || line, ',((?:[^,"]+|"[^"]*")*)', 1),
    lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substr(x, 2, len(x) - 2), '""', '"') ELSE x END
  ) AS f
  FROM agency_lines
  WHERE len(replace(line, '"', '')) % 2 = len(line) % 2 AND NOT (starts_with(line, 'report_no') OR starts_with(line, chr(65279) || 'report_no'))
), records AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS incident_id, regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS killed, path, "offset", ingested_at FROM csv
), ours AS (
  SELECT * FROM records WHERE incident_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at DESC NULLS LAST, path DESC, "offset" DESC) = 1
), reports AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS incident_id, regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS killed, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS reported_at, path, "offset" FROM reports_csv
), theirs AS (
  SELECT * FROM reports WHERE incident_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC NULLS LAST, path DESC, "offset" DESC) = 1
), sides AS (
  SELECT coalesce(o.incident_id, t.incident_id) AS incident_id, CASE WHEN regexp_full_match(o.killed, '[+-]?[0-9]+') THEN TRY_CAST(o.killed AS INTEGER) END AS incident_killed, CASE WHEN regexp_full_match(t.killed, '[+-]?[0-9]+') THEN TRY_CAST(t.killed AS INTEGER) END AS agency_killed,
    o.incident_id IS NULL AS only_report, t.incident_id IS NULL AS no_report
  FROM ours o FULL JOIN theirs t ON o.incident_id = t.incident_id
)
SELECT incident_id, incident_killed, agency_killed, CASE WHEN no_report THEN 'no_report' WHEN only_report THEN 'no_incident'
  WHEN incident_killed IS NULL OR agency_killed IS NULL THEN 'unreadable' WHEN incident_killed = agency_killed THEN 'equal' ELSE 'different' END AS status
FROM sides
