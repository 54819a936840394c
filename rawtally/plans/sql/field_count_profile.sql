-- Lines per (table, comma-split field count), quotes not honoured.
SELECT table_name, n_fields, CAST(count(*) AS BIGINT) AS n_lines FROM (
  SELECT 'incident_lines' AS table_name, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields FROM incident_lines
  UNION ALL
  SELECT 'weather_lines', CAST(len(string_split(line, ',')) AS INTEGER) FROM weather_lines
  UNION ALL
  SELECT 'listing_lines', CAST(len(string_split(line, ',')) AS INTEGER) FROM listing_lines
) GROUP BY 1, 2
