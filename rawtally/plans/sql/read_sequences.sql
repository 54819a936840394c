-- Sequence lines tagged with the nearest earlier header's record id.
WITH h AS (
  SELECT path, "offset", line, CASE WHEN starts_with(line, '>') THEN regexp_extract(line, '^>(\S*)', 1) END AS header
  FROM sequence_lines
), t AS (
  SELECT path, "offset", line, header,
         last_value(header IGNORE NULLS) OVER (PARTITION BY path ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_id
  FROM h
), s AS (SELECT path, "offset", record_id, line FROM t WHERE header IS NULL)
SELECT path, "offset", record_id, line FROM s
