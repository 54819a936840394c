-- The gender percentages within each state.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), g AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, list_distinct(list_filter(list_transform(string_split(regexp_replace(f[23], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '||'),
           lambda x: CASE WHEN contains(x, 'Male') THEN 'Male' WHEN contains(x, 'Female') THEN 'Female' END),
           lambda y: y IS NOT NULL)) AS genders
  FROM l WHERE len(f) >= 23
), q AS (SELECT * FROM g WHERE len(genders) > 0), t AS (SELECT state, count(*) AS total FROM q GROUP BY 1),
e AS (SELECT state, unnest(genders) AS gender FROM q)
SELECT e.state, gender, CAST(count(*) AS BIGINT) AS n_incidents, 100.0 * count(*) / any_value(t.total) AS pct
FROM e JOIN t ON e.state = t.state GROUP BY 1, 2
