-- Persons by state, role, gender and outcome; the packed lists are joined by person.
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
), parts AS (
  SELECT incident_id, state, 'age' AS field, unnest(list_transform(string_split(f[20], '||'), lambda e: string_split(e, '::'))) AS p, generate_subscripts(string_split(f[20], '||'), 1) AS place FROM latest
  UNION ALL SELECT incident_id, state, 'status' AS field, unnest(list_transform(string_split(f[22], '||'), lambda e: string_split(e, '::'))) AS p, generate_subscripts(string_split(f[22], '||'), 1) AS place FROM latest
  UNION ALL SELECT incident_id, state, 'gender' AS field, unnest(list_transform(string_split(f[23], '||'), lambda e: string_split(e, '::'))) AS p, generate_subscripts(string_split(f[23], '||'), 1) AS place FROM latest
  UNION ALL SELECT incident_id, state, 'role' AS field, unnest(list_transform(string_split(f[24], '||'), lambda e: string_split(e, '::'))) AS p, generate_subscripts(string_split(f[24], '||'), 1) AS place FROM latest
), entries AS (
  SELECT incident_id, state, field, regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS idx, regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value, place FROM parts
  WHERE p[2] != '' AND len(list_filter(p[3:], lambda x: x != '')) = 0
), firsts AS (
  SELECT incident_id, state, CAST(idx AS INTEGER) AS idx, field, arg_min(value, place) AS value FROM entries
  WHERE regexp_full_match(idx, '[0-9]+') AND TRY_CAST(idx AS INTEGER) IS NOT NULL GROUP BY 1, 2, 3, 4
), people AS (
  SELECT incident_id, state, idx, any_value(value) FILTER (field = 'age') AS age, any_value(value) FILTER (field = 'status') AS status,
    any_value(value) FILTER (field = 'gender') AS gender, any_value(value) FILTER (field = 'role') AS role
  FROM firsts GROUP BY 1, 2, 3
), labelled AS (
  SELECT state, role, CASE WHEN contains(gender, 'Male') THEN 'Male' WHEN contains(gender, 'Female') THEN 'Female' END AS gender,
    CASE WHEN contains(status, 'Killed') THEN 'Killed' WHEN contains(status, 'Injured') THEN 'Injured' WHEN contains(status, 'Arrested') THEN 'Arrested' WHEN contains(status, 'Unharmed') THEN 'Unharmed' END AS outcome,
    CASE WHEN regexp_full_match(age, '[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age
  FROM people
)
SELECT state, role, gender, outcome, CAST(count(*) AS BIGINT) AS n_participants, avg(age) AS avg_age
FROM labelled WHERE role != '' AND gender IS NOT NULL AND outcome IS NOT NULL GROUP BY 1, 2, 3, 4
