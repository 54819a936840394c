-- Shannon entropy of the pooled symbols in nats.
WITH s AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM sequence_lines WHERE NOT starts_with(line, '>')
), c AS (SELECT symbol, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY 1), t AS (SELECT sum(n) AS total FROM c)
SELECT sum(CASE WHEN n = total THEN 0.0 ELSE -(n / total) * ln(n / total) END) + 0.0 AS entropy,
       CAST(count(*) AS BIGINT) AS n_symbols, CAST(any_value(total) AS BIGINT) AS total FROM c, t
