-- Each day's incidents per state beside the daily mean of the 28 days before.
WITH csv AS (
  SELECT path, "offset", ingested_at, list_transform(
    regexp_extract_all(',' || line, ',((?:[^,"]+|"[^"]*")*)', 1),
    lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substr(x, 2, len(x) - 2), '""', '"') ELSE x END
  ) AS f
  FROM incident_lines
  WHERE len(replace(line, '"', '')) % 2 = len(line) % 2 AND NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), accepted AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS incident_id, path, "offset", ingested_at, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
    CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DATE) END AS date, f
  FROM csv WHERE len(f) = 27
), latest AS (
  SELECT * FROM accepted WHERE incident_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at DESC NULLS LAST, path DESC, "offset" DESC) = 1
), daily AS (SELECT state, date, count(*) AS n FROM latest GROUP BY 1, 2),
means AS (
  SELECT a.state, a.date, a.n,
    CASE WHEN a.date - (SELECT min(date) FROM latest) >= 28 THEN coalesce(sum(b.n), 0) / 28.0 END::DOUBLE AS expected
  FROM daily a LEFT JOIN daily b ON b.state = a.state AND b.date BETWEEN a.date - 28 AND a.date - 1
  GROUP BY a.state, a.date, a.n
)
SELECT state, date, CAST(n AS BIGINT) AS n_incidents, expected, n - expected AS excess FROM means
