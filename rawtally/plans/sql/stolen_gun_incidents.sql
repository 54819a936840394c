-- Lines whose trimmed stolen-gun list contains 'Stolen'; no row when none.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
)
SELECT CAST(count(*) AS BIGINT) AS n_incidents FROM l
WHERE len(f) >= 12 AND contains(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'Stolen')
HAVING count(*) > 0
