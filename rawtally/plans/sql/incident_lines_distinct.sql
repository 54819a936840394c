-- Distinct non-header line texts with copy counts and first arrival.
SELECT line, CAST(count(*) AS BIGINT) AS n_copies, min(ingested_at) AS first_ingested_at
FROM incident_lines WHERE NOT (starts_with(line, 'incident_id') OR starts_with(line, chr(65279) || 'incident_id')) GROUP BY line
