-- Participants per city name and gender; states merge.
WITH p AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS t FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id'))
), q AS (
  SELECT regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, regexp_replace(t[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city_or_county,
         list_filter(list_transform(string_split(regexp_replace(t[23], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '||'),
           lambda x: CASE WHEN contains(x, 'Male') THEN 'Male' WHEN contains(x, 'Female') THEN 'Female' END),
           lambda y: y IS NOT NULL) AS labels
  FROM p WHERE len(t) >= 23 AND t[4] <> '' AND t[23] <> ''
), e AS (SELECT city_or_county, unnest(labels) AS gender FROM q)
SELECT city_or_county, gender, CAST(count(*) AS BIGINT) AS n_participants FROM e GROUP BY 1, 2
