-- Untrimmed comma-split fields of every non-header incident line.
WITH l AS (
  SELECT path, "offset", string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
)
SELECT path, "offset", CAST(len(f) AS INTEGER) AS n_fields, f[1] AS incident_id, f[2] AS date, f[3] AS state,
       f[4] AS city_or_county, f[6] AS n_killed, f[12] AS gun_stolen, f[13] AS gun_type,
       f[20] AS participant_age, f[23] AS participant_gender
FROM l
