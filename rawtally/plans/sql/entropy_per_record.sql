-- Shannon entropy of each record's code points.
WITH h AS (
  SELECT path, "offset", line, CASE WHEN starts_with(line, '>') THEN regexp_extract(line, '^>(\S*)', 1) END AS header
  FROM sequence_lines
), t AS (
  SELECT path, "offset", line, header,
         last_value(header IGNORE NULLS) OVER (PARTITION BY path ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_id
  FROM h
), s AS (SELECT path, "offset", record_id, line FROM t WHERE header IS NULL), c AS (
  SELECT path, record_id, unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM s WHERE record_id IS NOT NULL
), n AS (SELECT path, record_id, symbol, count(*) AS n FROM c GROUP BY 1, 2, 3),
l AS (SELECT path, record_id, sum(n) AS length FROM n GROUP BY 1, 2)
SELECT n.path, n.record_id, CAST(any_value(l.length) AS BIGINT) AS length,
       sum(CASE WHEN n.n = l.length THEN 0.0 ELSE -(n.n / l.length) * ln(n.n / l.length) END) + 0.0 AS entropy
FROM n JOIN l USING (path, record_id) GROUP BY 1, 2
