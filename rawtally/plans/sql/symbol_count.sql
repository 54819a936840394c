-- Code-point counts of non-header sequence lines plus a Total row.
WITH s AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM sequence_lines WHERE NOT starts_with(line, '>')
), c AS (SELECT symbol, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY 1)
SELECT symbol, n FROM c UNION ALL SELECT 'Total', CAST(sum(n) AS BIGINT) FROM c
