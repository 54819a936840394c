-- -p ln p per symbol from the saved counts, p = n / total.
WITH s AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM sequence_lines WHERE NOT starts_with(line, '>')
), c AS (SELECT symbol, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY 1), t AS (SELECT sum(n) AS total FROM c)
SELECT symbol, CASE WHEN n = total THEN 0.0 ELSE -(n / total) * ln(n / total) END AS entropy FROM c, t
